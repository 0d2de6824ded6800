"""Quality of documents: random-indexing word vectors, pooled, and a two-layer network with calibrated scores.

Words are hashed to buckets. A bucket's vector is the sum, over the whole corpus, of sparse random index vectors of
the words that stand up to two places from it. A document is the mean and the spread of its words' vectors. The network
learns from a bounded sample of labelled documents; a temperature, fitted on labelled documents that it has not seen,
turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.tables import corpus_table, stored
from ballotlake.llm.totals import SCHEMA, summed, total_rows
from ballotlake.llm.words import mixed, text_slices, word_hashes
from ballotlake.session import ship_package

BUCKETS, SIZE, REACH = 1 << 14, 32, 2
#: Most labelled documents that the network is fitted on.
TRAINING_ROWS = 20_000
HIDDEN, STEPS, RATE, DECAY = 32, 400, 0.01, 1e-4
#: Part of the labelled documents that nothing is fitted on: crc32(doc_id) modulo FOLDS is HELD_OUT.
FOLDS, HELD_OUT = 3, 1


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        for _, content, offsets in text_slices(batch.column(0)):
            words, firsts = word_hashes(content, offsets, fold_case=False)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
            rows = (words % np.uint64(BUCKETS)).astype(np.int64) * SIZE
            index = mixed(words + np.uint64(1))
            for step in range(1, REACH + 1):
                near = text[step:] == text[:-step]
                for to, of in ((rows[:-step], index[step:]), (rows[step:], index[:-step])):
                    to, of = to[near], of[near]
                    for shift in (0, 16):  # two entries of an index vector, each with its sign
                        place = ((of >> np.uint64(shift)) % np.uint64(SIZE)).astype(np.int64)
                        sign = 1.0 - 2.0 * ((of >> np.uint64(shift + 12)) & np.uint64(1)).astype(np.float64)
                        total += np.bincount(to + place, sign, minlength=len(total))
    yield total_rows("contexts", total)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Vectors of unit length for all word buckets, from every text of documents (text)."""
    ship_package(documents.sparkSession)
    sums = summed(documents.select("text").mapInArrow(_count_contexts, SCHEMA), BUCKETS * SIZE)
    vectors = sums.get("contexts", np.zeros(BUCKETS * SIZE)).reshape(BUCKETS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, features) for documents (doc_id, text): mean and spread of the word vectors, zeros without words."""
    ship_package(documents.sparkSession)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content, offsets in text_slices(batch.column(1), 1 << 19):
                words, firsts = word_hashes(content, offsets, fold_case=False)
                counts = np.diff(firsts)
                pooled = np.zeros((len(counts), 2 * SIZE), dtype=np.float32)
                if len(words):
                    full, own = counts > 0, vectors[words % np.uint64(BUCKETS)]
                    starts = firsts[:-1][full]
                    mean = np.add.reduceat(own, starts) / counts[full, None]
                    square = np.add.reduceat(own * own, starts) / counts[full, None]
                    pooled[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
                rows = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * 2 * SIZE, pooled.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(counts)), rows], ["doc_id", "features"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pool, "doc_id long, features array<float>")


class Network:
    """Two layers over standardised features; `scores` gives probabilities calibrated by a temperature."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        checked = random.random(len(labels)) < 0.2
        checked &= len(labels) >= 50
        self.mean, self.spread = features.mean(0), features.std(0) + 1e-3
        self.weights = [random.normal(0, 1 / np.sqrt(features.shape[1]), (features.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        self._fit(features[~checked], labels[~checked])
        if checked.any():
            raw = self._raw(features[checked])
            tried = np.exp(np.linspace(-2, 3, 101))
            self.temperature = tried[np.argmin([np.logaddexp(0, np.where(labels[checked] == 1, -raw, raw) / t).mean() for t in tried])]

    def _raw(self, features: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.weights
        return np.tanh((features - self.mean) / self.spread @ first + bias) @ second + last

    def _fit(self, features: np.ndarray, labels: np.ndarray) -> None:
        x = (features - self.mean) / self.spread
        first_moments, second_moments = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, STEPS + 1):
            first, bias, second, last = self.weights
            hidden = np.tanh(x @ first + bias)
            error = (1 / (1 + np.exp(-np.clip(hidden @ second + last, -30, 30))) - labels) / len(labels)
            back = np.outer(error, second) * (1 - hidden**2)
            slopes = [x.T @ back + DECAY * first, back.sum(0), hidden.T @ error + DECAY * second, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first_moments[i] = 0.9 * first_moments[i] + 0.1 * slope
                second_moments[i] = 0.999 * second_moments[i] + 0.001 * slope**2
                change = first_moments[i] / (1 - 0.9**step) / (np.sqrt(second_moments[i] / (1 - 0.999**step)) + 1e-8)
                self.weights[i] = self.weights[i] - RATE * change

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw(features) / self.temperature, -30, 30)))


def train_network(vectors: DataFrame, labels: DataFrame) -> Network | None:
    """Fit on at most TRAINING_ROWS rows of vectors (doc_id, features) with labels (doc_id, quality); None without any.

    These are the rows with the smallest hashes of their doc_id. A bound on the hash leaves few more than these to be
    sorted, however many labels there are; only if too few of them have a vector does the search take all labels.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").dropna()
    order, share = F.xxhash64("doc_id"), 1.5 * TRAINING_ROWS / max(1, labels.count())

    def first(some: DataFrame) -> pa.Table:
        return some.join(vectors, "doc_id").orderBy(order, "doc_id").limit(TRAINING_ROWS).select("features", "quality").toArrow()

    rows = first(labels.filter(order <= int((share - 0.5) * 2**64)) if share < 1 else labels)
    if share < 1 and rows.num_rows < TRAINING_ROWS:
        rows = first(labels)
    if not rows.num_rows:
        return None
    features = np.concatenate([c.flatten().to_numpy() for c in rows["features"].chunks]).reshape(rows.num_rows, -1)
    return Network(features.astype(np.float64), rows["quality"].to_numpy().astype(np.float64))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of documents (doc_id, text), learnt from labels (doc_id, quality).

    A null or empty text is scored as one without words. Without labels every score is 0.5. Labels of documents that
    are held out are never used.
    """
    vectors = stored(document_vectors(documents, word_vectors(documents)), "document-vectors")
    network = train_network(vectors, labels.filter(~held_out()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, 2 * SIZE)
            got = network.scores(features) if network else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(got, pa.float64())], ["doc_id", "score"])

    scored = vectors.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
