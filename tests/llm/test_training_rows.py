"""Which labelled rows the quality model is fitted on. All rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from ballotlake.llm import quality


def test_the_same_rows_are_taken_however_many_labels_have_vectors(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_ROWS", 40)
    monkeypatch.setattr(quality, "Network", lambda features, labels: sorted(features[:, 0].tolist()))
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    for most in (1000, 100):  # with 100 vectors, too few labels lie under the bound
        vectors = spark.range(most).select(F.col("id").alias("doc_id"), F.array(F.col("id").cast("double")).alias("features"))
        expected = vectors.orderBy(F.xxhash64("doc_id")).limit(40).collect()
        assert quality.train_network(vectors, labels) == sorted(float(r.doc_id) for r in expected)
    assert quality.train_network(vectors, labels.limit(0)) is None
