"""Exact top-k search against plain inner products."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ballotlake.llm import top_scores


def expected(vectors: dict[int, list[int]], queries: list[int], k: int) -> set[tuple]:
    found = set()
    for query in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[query], v, strict=False)), i) for i, v in vectors.items() if i != query]
        found |= {(query, rank, i, max(min(-score, 2**63 - 1), -(2**63))) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def answers(spark, rows: list[tuple], k: int) -> list[tuple]:
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "id long, numbers array<long>, score string")
    return [tuple(r) for r in top_scores.top_scores(vectors, F.col("id") % 5 == 0, k).collect()]


def test_scores_equal_plain_products_with_ties_and_odd_lengths(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "SCORES", 8)
    dice = random.Random(4)
    vectors = {i: [dice.randint(-2, 2) for _ in range(dice.choice([0, 3, 6, 6, 6]))] for i in range(-10, 90)}
    vectors |= {i: [1, 0, 1] for i in range(90, 130)}
    rows = [*vectors.items(), (None, [1, 1]), (1000, None), (1005, [1, None])]
    found = answers(spark, rows, 7)
    assert len(found) == len(set(found)) and set(found) == expected(vectors, [i for i in vectors if i % 5 == 0], 7)


def test_fewer_vectors_than_places_and_very_large_numbers(spark):
    vectors = {5: [2**62, 3], 6: [2**62, -1], 7: [-(2**62), 1], 10: [1, 1]}
    assert set(answers(spark, list(vectors.items()), 20)) == expected(vectors, [5, 10], 20)
    assert answers(spark, [(5, [1])], 20) == [] and answers(spark, [], 20) == []


def test_embeddings_with_missing_or_infinite_numbers_take_no_part(spark, scratch):
    rows = [(20, [0.5, -0.01]), (1, [0.25, 0.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = top_scores.best_matching_embeddings(spark, scratch)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and [tuple(r) for r in found.collect()] == [(20, 1, 1, 32 * 16)]
