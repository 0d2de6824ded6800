"""Benchmark passages in documents, found with up to 8 % of edits.

A test item that may differ in k places is cut into k + 1 pieces; any occurrence within k edits holds one piece
unchanged. Documents are searched for all pieces at once; around each hit, Myers' bit-parallel algorithm computes the
edit distance. Letter case and white space don't count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.tables import corpus_table
from ballotlake.session import ship_package

ERROR_RATE = 0.08
#: Characters of test items that one pass over the documents searches for (one item more may exceed it).
PASS_CHARS = 5_000_000


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """The item as errors + 1 pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(item: str, text: str) -> tuple[int, int]:
    """(fewest edits that turn the item into a part of the text, where the first such part ends), by Myers' algorithm."""
    masks: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        masks[letter] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best, end = score, 0
    for at, letter in enumerate(text, 1):
        equal = masks.get(letter, 0)
        across = (((equal & plus) + plus) ^ plus) | equal
        up = equal | minus
        rise, fall = minus | (full & ~(across | plus)), plus & across
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        plus, minus = fall | (full & ~(up | rise)), rise & up
        if score < best:
            best, end = score, at
    return best, end


class ItemSearch:
    """Searches texts for a bounded list of test items (item_id, text)."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, t, int(ERROR_RATE * len(t))) for i, t in items if t]
        self.automaton, places = ahocorasick.Automaton(), defaultdict(list)
        for number, (_, text, errors) in enumerate(self.items):
            for at, piece in pieces(text, errors):
                places[piece].append((number, at))
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, int]]:
        """(item_id, edits, index of the word in which the match ends) for each item that the text holds."""
        text, windows = normal(text), defaultdict(list)
        if not self.items or not text:
            return []
        for end, (length, found) in self.automaton.iter(text):
            for number, at in found:
                windows[number].append(end + 1 - length - at)
        results = []
        for number, starts in windows.items():
            item_id, item, errors = self.items[number]
            exact = text.find(item)
            if exact >= 0:
                results.append((item_id, 0, text.count(" ", 0, exact + len(item))))
                continue
            best, done = (errors + 1, 0), -1
            for start in sorted(starts):
                first, last = max(0, start - errors), start + len(item) + errors
                if last > done:
                    edits, end = best_match(item, text[first:last])
                    best, done = min(best, (edits, first + end)), start + len(item) + errors if start - errors <= done else last
            if best[0] <= errors:
                results.append((item_id, best[0], text.count(" ", 0, best[1])))
        return results


def _searcher(items: list[tuple[int, str]]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemSearch(items)
        for batch in batches:
            found = [(d.as_py(), *m) for d, t in zip(batch.column(0), batch.column(1), strict=True) if t.is_valid for m in finder.matches(t.as_py())]
            yield pa.RecordBatch.from_pydict(
                {name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(("doc_id", "item_id", "edits", "last_word"))}
            )

    return search


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, last_word) for each benchmark item (item_id, text) that a document (doc_id, text) holds.

    `edits` is the smallest number of changed, missing or extra characters, at most 8 % of the item's length;
    `last_word` counts the white-space separated words before the one in which that match ends. Null and empty texts
    match nothing. Equal rows give equal results, row by row. Items are searched in passes of bounded size.
    """
    ship_package(documents.sparkSession)
    texts, results, waiting, chars = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), [], [], 0
    schema = "doc_id long, item_id long, edits long, last_word long"
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        waiting.append((item_id, normal(text)))
        chars += len(waiting[-1][1])
        if chars >= PASS_CHARS:
            results.append(texts.mapInArrow(_searcher(waiting), schema))
            waiting, chars = [], 0
    results.append(texts.mapInArrow(_searcher(waiting), schema))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_contamination(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
