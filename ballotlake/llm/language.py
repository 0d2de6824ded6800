"""Languages of documents as a mixture, estimated by expectation-maximisation.

Every language has a model of letter sequences: counts of the last one to four bytes of a word up to each byte, over
all texts labelled with it. A document's words are draws from a mixture of the languages. EM estimates the shares;
the set of languages is the one with the best likelihood after a penalty of half the logarithm of the word count for
each further language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotlake.llm.tables import corpus_table
from ballotlake.llm.totals import SCHEMA, summed, total_rows
from ballotlake.llm.words import _LOWER, _SPACE, text_slices, word_spans
from ballotlake.session import ship_package

UNDETERMINED = "und"
SEQUENCES = 1 << 16
SMOOTHING = 0.5
EM_STEPS = 12
#: Part of the labelled documents that no model is fitted on: crc32(doc_id) modulo FOLDS is HELD_OUT.
FOLDS, HELD_OUT = 4, 2


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def sequences(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, the bucket of the last one to four bytes of its word up to it."""
    now = np.where(_SPACE[content], 0, _LOWER[content]).astype(np.uint32)
    code, before = now.copy(), now
    inner = offsets[offsets < len(content)]
    for place in (8, 16, 24):
        shifted = np.zeros_like(before)
        shifted[1:] = before[:-1]
        shifted[inner] = 0
        if place > 8:
            shifted[before == 0] = 0  # the word began later
        code |= shifted << np.uint32(place)
        before = shifted
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column(0).to_pylist()
        for first, content, offsets in text_slices(batch.column(1)):
            names = sorted(set(labels[first : first + len(offsets) - 1]))
            codes = np.array([names.index(x) for x in labels[first : first + len(offsets) - 1]], dtype=np.int64)
            at = np.repeat(codes * SEQUENCES, np.diff(offsets)) + sequences(content, offsets)
            counts = np.bincount(at[~_SPACE[content]], minlength=len(names) * SEQUENCES).reshape(len(names), SEQUENCES)
            for name, own in zip(names, counts, strict=True):
                totals[name] = totals.get(name, 0) + own
    for name, own in totals.items():
        yield total_rows(name, own)


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Log-probabilities of letter sequences for each language of (lang, text); rows without either don't count."""
    ship_package(labelled.sparkSession)
    parts = labelled.select("lang", "text").dropna().mapInArrow(_count, SCHEMA)
    totals = summed(parts, SEQUENCES)
    return {name: np.log((totals[name] + SMOOTHING) / (totals[name].sum() + SMOOTHING * SEQUENCES)) for name in sorted(totals)}


def _mixture(words: np.ndarray, starts: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EM for several documents at once: likelihoods of words (word x language) to (shares, log-likelihoods)."""
    best = words.max(1, keepdims=True)
    odds, of = np.exp(words - best), np.repeat(np.arange(len(counts)), counts)
    for _ in range(EM_STEPS):
        mixed = odds * shares[of]
        mixed /= mixed.sum(1, keepdims=True)
        shares = np.add.reduceat(mixed, starts) / counts[:, None]
    fit = np.add.reduceat(np.log((odds * shares[of]).sum(1)) + best[:, 0], starts)
    return shares, fit


def choose_languages(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of languages in each document, as EM finds them in all languages and in the chosen set only."""
    starts = np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64)
    languages = words.shape[1]
    shares, fit = _mixture(words, starts, counts, np.full((len(counts), languages), 1 / languages))
    alone = np.add.reduceat(words, starts)
    chosen = np.zeros_like(shares)
    chosen[np.arange(len(counts)), alone.argmax(1)] = 1
    penalty = np.log(np.maximum(counts, 2)) / 2
    for i in np.flatnonzero(fit - alone.max(1) > penalty):  # more than one language may pay off
        own, order, score = words[starts[i] : starts[i] + counts[i]], np.argsort(-shares[i]), alone[i].max()
        for size in range(2, languages + 1):
            among = order[:size]
            part, got = _mixture(own[:, among], np.zeros(1, np.int64), counts[i : i + 1], shares[i : i + 1, among] + 1e-6)
            if got[0] - (size - 1) * penalty[i] <= score:
                break
            score, chosen[i] = got[0] - (size - 1) * penalty[i], 0
            chosen[i, among] = part[0]
    return shares, chosen


def _predictor(models: dict[str, np.ndarray]):
    names, tables = list(models), np.array(list(models.values()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column(2).to_pylist()
            for first, content, offsets in text_slices(batch.column(1)):
                n = len(offsets) - 1
                starts, ends, firsts = word_spans(content, offsets)
                at, words = sequences(content, offsets), np.empty((len(starts), len(names)))
                for k, table in enumerate(tables):
                    sums = np.concatenate(([0], np.cumsum(np.where(_SPACE[content], 0, table[at]))))
                    words[:, k] = sums[ends] - sums[starts]
                counts = np.diff(firsts)
                full = np.flatnonzero((counts > 0) & np.array(lettered[first : first + n], dtype=bool))
                found, score, languages = [UNDETERMINED] * n, np.zeros(n), [""] * n
                if len(full):
                    inside = np.repeat(np.isin(np.arange(n), full), counts)
                    shares, chosen = choose_languages(words[inside], counts[full])
                    for i, all_shares, own in zip(full, shares, chosen, strict=True):
                        k = int(own.argmax())
                        found[i], score[i] = names[k], min(1.0, max(0.0, all_shares[k]))
                        languages[i] = ",".join(names[j] for j in np.argsort(-own) if own[j] > 0)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, n) for c in (0, 3)), pa.array(found), pa.array(score), pa.array(languages), *(c.slice(first, n) for c in batch.columns[4:])],
                    ["doc_id", "held_out", "lang_pred", "score", "languages", *batch.schema.names[4:]],
                )

    return predict


def identify_languages(documents: DataFrame, models: dict[str, np.ndarray], whole_rows: bool = False) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, languages) for each row of documents (doc_id, text).

    `lang_pred` is the language with the largest share, `score` that share, `languages` the chosen set, largest share
    first. A null text, one without a letter, and every text when there are no models are `und` with score 0.
    With `whole_rows`, the column `row` holds each row of `documents` as it is.
    """
    ship_package(documents.sparkSession)
    row = [F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")] if whole_rows else []
    doc_id, lettered = F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not models:
        return documents.select(doc_id, held_out().alias("held_out"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit("").alias("languages"), *row)
    rows = documents.select(doc_id, "text", lettered.alias("lettered"), held_out().alias("held_out"), *row)
    found = StructType.fromDDL("doc_id long, held_out boolean, lang_pred string, score double, languages string")
    return rows.mapInArrow(_predictor(models), StructType([*found, *rows.schema[4:]]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, by models of the labelled documents that are not held out."""
    documents = corpus_table(spark, folder, "documents")
    return identify_languages(documents, learn_languages(documents.filter(~held_out())))
