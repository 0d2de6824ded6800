"""SentencePiece encoding and decoding of documents with a unigram model.

The pieces lie in a double-array trie over their UTF-8 bytes, with their log scores. All distinct words of a slice of
texts are segmented at once: the trie is walked from every character in step, then Viterbi picks the best segmentation
word by word. Words can be taken apart because a piece has white-space marks at its start only. Characters without a
piece fall back to bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.tables import corpus_table
from ballotlake.llm.words import _BASE, _BASE_INVERSE, _BYTE_VALUES, _powers_of, mixed, text_slices
from ballotlake.session import ship_package

MARK = "▁"
#: Score of a character without a piece, below the lowest score.
UNKNOWN_PENALTY = 10.0
SLICE_BYTES = 1 << 18


@dataclass
class Model:
    """Pieces as bytes (white-space marks as spaces), and the trie: next = base[node] + byte + 1 if check[next] == node."""

    texts: list[bytes]
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    bytes: np.ndarray


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, check, piece): the double-array trie of words with their numbers; piece is -1 where no word ends."""
    tree: dict = {}
    for word, number in words.items():
        node = tree
        for byte in word:
            node = node.setdefault(byte, {})
        node[-1] = number
    base, check, piece = ([x] * (8 * sum(map(len, words)) + 1024) for x in (0, -1, -1))
    check[0], waiting, last = 0, [(0, tree)], {}
    for place, node in waiting:
        piece[place] = node.get(-1, -1)
        following = sorted(k + 1 for k in node if k >= 0)
        if not following:
            continue
        kind = min(len(following), 8)  # nodes with as many branches look on from where the last one fitted
        start = last.get(kind, 0)
        while any(check[start + k] >= 0 for k in following):
            start += 1
        base[place] = last[kind] = start
        for k in following:
            check[start + k] = place
            waiting.append((start + k, node[k - 1]))
    used = max(place for place, _ in waiting) + 300
    return tuple(np.array(x[:used], dtype=np.int32) for x in (base, check, piece))


def load_model(path: str) -> Model:
    """Read the pieces and scores of a SentencePiece model file with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_file=path)
    texts, scores, words, single = [], [], {}, np.zeros(256, dtype=np.int64)
    for i in range(source.vocab_size()):
        name = source.id_to_piece(i)
        scores.append(source.get_score(i))
        if source.is_byte(i):
            single[int(name[3:5], 16)] = i
            texts.append(bytes([int(name[3:5], 16)]))
        elif source.is_control(i) or source.is_unknown(i):
            texts.append(b"")
        else:
            texts.append(name.replace(MARK, " ").encode())
            words[name.encode()] = i
    return Model(texts, *double_array(words), np.array(scores), single)


def segment(model: Model, content: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of words that lie end to end in `content` (word i from firsts[i] to firsts[i + 1]).

    Returns the piece ids of all words in order, and the index of each word's first piece (with the total at the end).
    """
    size, lengths = len(content), np.diff(firsts)
    ends = np.repeat(firsts[1:], lengths)
    begins = np.flatnonzero((content & 0xC0) != 0x80).astype(np.int32)
    char_ends = np.append(begins[1:], np.int32(size))
    node, at, own = np.zeros(len(begins), dtype=np.int32), begins, np.arange(len(begins), dtype=np.int32)
    found, single = [], np.zeros(len(begins), dtype=bool)
    while len(own):
        after = model.base[node] + content[at] + 1
        good = model.check[after] == node
        own, at, node = own[good], at[good] + 1, after[good]
        hit = model.piece[node] >= 0
        found.append((begins[own[hit]], at[hit], model.piece[node[hit]]))
        single[own[hit][at[hit] == char_ends[own[hit]]]] = True
        more = at < ends[begins[own]]
        own, at, node = own[more], at[more], node[more]
    found.append((begins[~single], char_ends[~single], np.full((~single).sum(), -1, dtype=np.int32)))
    start, end, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    score = np.where(piece < 0, model.scores.min() - UNKNOWN_PENALTY, model.scores[piece])
    word_start = np.repeat(firsts[:-1], lengths)
    depth = end - word_start[start]
    longest = int((end - start).max()) + 1
    group = depth * longest + end - start  # one place has one piece of each length at most
    order = np.argsort(group.astype(np.uint16) if group.max() < 1 << 16 else group, kind="stable")
    start, end, piece, score, group = (x[order] for x in (start, end, piece, score, group))
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(group)]))
    best, came, chosen = np.full(size + 1, -np.inf), np.zeros(size + 1, dtype=np.int64), np.full(size + 1, -1)
    opening = np.zeros(size + 1, dtype=bool)
    opening[firsts[:-1]] = True
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        # `best` is kept by the last byte before a place, so that one word's end and the next one's start stay apart
        total = np.where(opening[start[a:b]], 0.0, best[start[a:b] - 1]) + score[a:b]
        to = end[a:b] - 1
        better = total > best[to]
        to = to[better]
        best[to], came[to], chosen[to] = total[better], start[a:b][better], piece[a:b][better]
    paths, places, word = [], firsts[1:] - 1, np.arange(len(lengths))
    while len(word):
        paths.append((word, came[places], places + 1, chosen[places]))
        going = came[places] > firsts[word]
        word, places = word[going], came[places[going]] - 1
    if not paths:
        return np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
    word, start, end, piece = (np.concatenate(x) for x in zip(*paths, strict=True))
    order = np.argsort(start)
    word, start, end, piece = word[order], start[order], end[order], piece[order]
    counts = np.where(piece < 0, end - start, 1)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    ids = np.repeat(piece, counts)
    spread = np.repeat(start, counts) + np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    ids = np.where(ids < 0, model.bytes[content[spread]], ids)
    per_word = np.bincount(word, counts, minlength=len(lengths)).astype(np.int64)
    return ids, np.concatenate(([0], np.cumsum(per_word)))


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of several runs, one after the other."""
    offsets = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - offsets, counts)


def _marked(column: pa.Array) -> pa.Array:
    """Texts with a white-space mark at their start and for each space; null and empty texts stay empty."""
    column = column.cast(pa.large_string()).fill_null("")
    marked = pc.replace_substring(column, " ", MARK)
    before, empty = pa.scalar(MARK, pa.large_string()), pa.scalar("", pa.large_string())
    return pc.if_else(pc.equal(column, empty), empty, pc.binary_join_element_wise(before, marked, empty))


def _parts(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(index of the first text, texts) in slices of about SLICE_BYTES, not copied; a longer text is alone."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield first, column.slice(first, last - first)
        first = last


def encode(model: Model, column: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
    """Yield (index of the first text, piece ids of each text) slice by slice; null and empty texts have no pieces."""
    for first, part in _parts(column):
        for inner, ids in _encode_part(model, _marked(part)):
            yield first + inner, ids


def _encode_part(model: Model, marked: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
    mark = np.frombuffer(MARK.encode(), dtype=np.uint8)
    for first, content, offsets in text_slices(marked, 2 * SLICE_BYTES):
        size = len(content)
        if not size:
            yield first, pa.ListArray.from_arrays(np.zeros(len(offsets), dtype=np.int32), pa.array([], pa.int32()))
            continue
        marks = np.zeros(size, dtype=bool)
        marks[: max(size - 2, 0)] = (content[:-2] == mark[0]) & (content[1:-1] == mark[1]) & (content[2:] == mark[2])
        opening = marks.copy()
        opening[3:] &= ~marks[:-3]  # a run of marks belongs to the word after it
        opening[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(opening)
        lengths = np.diff(np.append(starts, size))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[content] * _powers_of(_BASE, size)[:-1], out=sums[1:])
        hashes = mixed((sums[starts + lengths] - sums[starts]) * _powers_of(_BASE_INVERSE, size)[starts])
        _, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        own = lengths[example]
        ids, places = segment(model, content[_gather(starts[example], own)], np.concatenate(([0], np.cumsum(own))))
        counts = np.diff(places)[word]
        totals = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, offsets)]
        yield first, pa.ListArray.from_arrays(totals.astype(np.int32), ids[_gather(places[:-1][word], counts)].astype(np.int32))


def decode(model: Model, ids: pa.ListArray) -> list[str]:
    """The texts of lists of piece ids; bytes that form no character become the replacement character."""
    texts = pa.array(model.texts, pa.binary()).take(ids.flatten())
    lists = pa.ListArray.from_arrays(ids.offsets if ids.offset == 0 else pc.subtract(ids.offsets, ids.offsets[0]), texts)
    return [x.as_py().decode("utf-8", "replace").removeprefix(" ") for x in pc.binary_join(lists, b"")]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, restored) for each row of documents (doc_id, text).

    `restored` says whether the pieces decode to the very text, null counting as empty; only texts that hold the
    white-space mark U+2581 itself do not.
    """
    ship_package(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast(load_model(model_file))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids in encode(model.value, batch.column(1)):
                texts = batch.column(1).slice(first, len(ids))
                same = [(a.as_py() or "") == b for a, b in zip(texts, decode(model.value, ids), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(ids)), ids, pc.list_value_length(ids), pa.array(same, pa.bool_())],
                    ["doc_id", "piece_ids", "n_pieces", "restored"],
                )

    schema = "doc_id long, piece_ids array<int>, n_pieces int, restored boolean"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encoded, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents, by the model in the folder that TOKENIZER_DIR names."""
    return encode_documents(corpus_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
