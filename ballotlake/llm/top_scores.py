"""Exact top-k search by inner product: every query is scored against every vector, term by term.

A term is a place in the vectors. Each block of vectors keeps, for every term, a posting list of the vectors that have a
number other than zero there. A query adds its own number times these weights into a dense array with one score for each
vector of the block. The best of each block are selected by partition, and those of all blocks merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlake.llm.tables import corpus_table, stored
from ballotlake.session import ship_package

#: Vectors that a block holds on average at most, and the least number of blocks, which spreads small tables over the cores.
BLOCK_ROWS, LEAST_BLOCKS = 1 << 16, 24
#: Scores that a task keeps at once.
SCORES = 1 << 20
FOUND = "query_id long, id long, score long"


class Postings:
    """The vectors of a block, by term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, numbers: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.largest = ids[order], int(np.abs(numbers.astype(float)).max(initial=0))
        rows, terms = np.repeat(np.argsort(order), sizes), _places(sizes)
        by_term = np.argsort(terms, kind="stable")
        by_term = by_term[numbers[by_term] != 0]
        self.rows, self.weights = rows[by_term], numbers[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(sizes.max(initial=0) + 1))

    def scores(self, sizes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Inner products of some queries with all vectors, a row for each vector; Python numbers where 64 bits may not do."""
        bound = float(np.abs(numbers.astype(float)).max(initial=0)) * self.largest * len(self.starts)
        kind = np.int32 if bound < 2**31 else np.int64 if bound < 2**62 else object
        rows, terms = np.repeat(np.arange(len(sizes)), sizes), _places(sizes)
        queries = np.zeros((max(len(self.starts) - 1, int(sizes.max(initial=0))), len(sizes)), dtype=kind)
        queries[terms, rows] = numbers
        totals, weights = np.zeros((len(self.ids), len(sizes)), dtype=kind), self.weights.astype(kind)
        for term, (start, end) in enumerate(zip(self.starts[:-1], self.starts[1:], strict=True)):
            if queries[term].any():
                totals[self.rows[start:end]] += weights[start:end, None] * queries[term]
        return totals


def _places(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each list of these sizes, one list after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k greatest scores, greatest first, ties to the smaller place."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    column = batch["numbers"]
    return batch["id"].to_numpy(), np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """(block, whether these rows are queries, rows) for rows sorted by both."""
    for batch in batches:
        keys = batch["block"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                yield int(keys[start] // 2), bool(keys[start] % 2), batch.slice(start, end - start)


def _scored(k: int):
    def answer(postings: Postings, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        step = max(1, SCORES // max(1, len(postings.ids)))
        for first in range(0, len(asked), step):
            ids, sizes, numbers = _lists(asked.slice(first, step))
            scores, found = postings.scores(sizes, numbers), []
            for column, query in enumerate(ids.tolist()):
                others = scores[:, column]
                start, end = np.searchsorted(postings.ids, [query, query + 1])
                if end > start:
                    others = np.delete(others, slice(start, end))
                places = best(others, k)
                rows = np.where(places >= start, places + (end - start), places)
                found.append((np.full(len(rows), query), postings.ids[rows], np.clip(others[places], -(2**63), 2**63 - 1).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, postings = None, [], None
        for block, asks, batch in _runs(batches):
            if block != current:
                current, rows, postings = block, [], None
            if not asks:
                rows.append(_lists(batch))
            elif rows:
                postings = postings or Postings(*(np.concatenate(c) for c in zip(*rows, strict=True)))
                yield from answer(postings, batch)

    return run


def top_scores(vectors: DataFrame, asks: Column, k: int) -> DataFrame:
    """(query_id, rank, id, score): the k vectors with the greatest inner product for each query, its own id left out.

    `vectors` has the columns id (long) and numbers (array of long); rows for which `asks` holds are the queries. Ranks
    start at 1, ties go to the smaller id. All k places are filled if there are as many other vectors. Missing places
    count as zeros, so vectors may differ in length. Rows without an id, without numbers or with a null among them take no
    part. Ids should be unique: rows that repeat a query's id are answered together. Scores beyond 64 bits become the
    nearest 64-bit number.

    Queries travel to every block of vectors, and vectors stay in theirs: a task holds one block and a batch of queries.
    """
    ship_package(vectors.sparkSession)
    whole = vectors.select("id", "numbers", F.coalesce(asks, F.lit(False)).alias("asks")).filter("id IS NOT NULL AND forall(numbers, x -> x IS NOT NULL)")
    whole = stored(whole, "vectors")
    blocks = max(LEAST_BLOCKS, -(-whole.count() // BLOCK_ROWS))
    placed = whole.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "id", "numbers")
    queries = whole.filter("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "asks", "id", "numbers")
    dealt = placed.unionAll(queries).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return dealt.mapInArrow(_scored(k), FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def best_matching_embeddings(spark: SparkSession, folder: str, k: int = 20, one_in: int = 20, scale: int = 64) -> DataFrame:
    """The k best matches among all embeddings for every vector whose id is divisible by `one_in`.

    Components become whole numbers, floor(scale * x). Vectors that are null or hold null or non-finite components take no part.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = corpus_table(spark, folder, "embeddings").filter(finite).select(F.col("vec_id").cast("long").alias("id"), numbers.alias("numbers"))
    return top_scores(vectors, F.col("id") % one_in == 0, k).withColumnRenamed("id", "vec_id")
