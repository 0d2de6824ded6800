"""Groups spelling variants of the words of a corpus: each word points to a far more frequent one that is one edit away.

Near words are found by a bit-sliced position index. For words of about the same length, every (position, letter) has a bit
set over the vocabulary. A word reads its letters one by one and keeps three sets: words without an error so far, words with
one replaced letter, and words with one letter more, which are read a position further on. Each step is a few operations
on whole machine words, for all words of the block at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.tables import stored
from ballotlake.session import ship_package

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words that an index block holds on average; blocks of more than MOST_WORDS are dealt out in parts.
BLOCK_WORDS, MOST_WORDS = 4096, 8192
NEAR = "word string, near string, near_n long"


def count_words(documents: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): maximal runs of letters in `text` with A-Z in lower case, and how often they occur; null texts have none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    return documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, member) for all bits that are set."""
    rows, words = np.nonzero(sets)
    at, bit = np.nonzero(np.unpackbits(sets[rows, words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return rows[at], words[at] * 64 + bit


def near_pairs(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs one edit apart, as places in `short` followed by `long`: the first is always in `short`.

    Both are letter codes, a row for each word; words of `long` have one letter more. Pairs within `short` appear both ways.
    """
    count, length = short.shape
    both = np.vstack([np.pad(short, ((0, 0), (0, 1))), long])
    alike, longer = _bits(np.arange(len(both))[None] < count), _bits(np.arange(len(both))[None] >= count)
    exact = np.repeat(alike | longer, count, axis=0)
    replaced, added = np.zeros_like(exact), np.zeros_like(exact)

    def position(place: int) -> tuple[np.ndarray, np.ndarray]:
        letters, which = np.unique(both[:, place], return_inverse=True)
        return letters, _bits(np.vstack([which == i for i in range(len(letters))] + [np.zeros(len(both), bool)]))

    def having(index: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
        letters, sets = index
        at = np.searchsorted(letters, wanted).clip(max=len(letters) - 1)
        return sets[np.where(letters[at] == wanted, at, len(letters))]

    here = position(0)
    for place in range(length):
        following, wanted = position(place + 1), short[:, place]
        same = having(here, wanted)
        added = (added | exact) & having(following, wanted)
        replaced = replaced & same | exact & ~same
        exact &= same
        here = following
    return _members(replaced & alike | (added | exact) & longer)


def _near(table: pa.Table) -> pa.Table:
    words, counts = table["word"].combine_chunks(), table["n"].to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    places = {length: np.flatnonzero(lengths == length) for length in np.unique(lengths).tolist()}
    texts = words.to_numpy(zero_copy_only=False)
    one, other = [np.zeros(0, int)], [np.zeros(0, int)]
    for length, short in places.items():
        long = places.get(length + 1, np.zeros(0, int))
        codes = [texts[p].astype(f"U{n}").view(np.uint32).reshape(len(p), n) for p, n in ((short, length), (long, length + 1))]
        both = np.concatenate([short, long])
        a, b = near_pairs(*codes)
        one, other = [*one, both[a], both[b[b >= len(short)]]], [*other, both[b], both[a[b >= len(short)]]]
    one, other = np.concatenate(one), np.concatenate(other)
    return pa.table({"word": words.take(one), "near": words.take(other), "near_n": pa.array(counts[other])})


def _blocks(words: DataFrame) -> DataFrame:
    """(bucket, one, two, word, n): words dealt out so that any two that are one edit apart share a group at least once.

    An edit leaves the first or the second half of the shorter word as it is, so each word is filed under its halves, once
    as the shorter and once as the longer one. Halves are hashed to buckets; a bucket that grows too large, because many
    words share a half, is cut into parts, and every two parts meet in a group of their own.
    """
    buckets = max(1, 4 * words.count() // BLOCK_WORDS)
    halves = [
        f"pmod(xxhash64({size}, {side}, {part}), {buckets})"
        for size in ("length(word)", "length(word) - 1")
        for side, part in ((0, f"left(word, ({size}) div 2)"), (1, f"right(word, {size} - ({size}) div 2)"))
    ]
    filed = words.select("word", "n", F.explode(F.array_distinct(F.array(*map(F.expr, halves)))).alias("bucket"))
    large = filed.groupBy("bucket").count().filter(F.col("count") > MOST_WORDS)
    parts = F.coalesce(F.ceil(F.col("count") / (MOST_WORDS // 2)), F.lit(1)).cast("int")
    placed = filed.join(large, "bucket", "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select("bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): for each word of (word, n), all others that differ by one inserted, deleted or replaced letter."""
    ship_package(words.sparkSession)
    return _blocks(words).groupBy("bucket", "one", "two").applyInArrow(_near, NEAR).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where the forms lead in the end. Every step doubles the distance covered."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(ahead, "root", "left"), "roots")
        if moved.filter("further IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of words (word, n).

    `form` is the most frequent near word (ties: the first in code-point order) if it occurs at least `ratio` times as often
    as the word, else null; `root` is where the forms lead from there, the word itself if it has none. Words must be unique
    and not null, as count_words gives them; an empty table gives an empty one.
    """
    words = stored(words.select("word", "n"), "words")
    choice = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), choice.alias("choice"))
    enough = -F.col("choice.less") >= ratio * F.col("n")
    chosen = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("choice.near")).alias("form"), F.when(enough, -F.col("choice.less")).alias("form_n")
    )
    chosen = stored(chosen, "forms")
    roots = _roots(chosen.filter("form IS NOT NULL"))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
