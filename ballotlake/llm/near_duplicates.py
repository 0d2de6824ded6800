"""Near-duplicate documents by SetSketch registers, confirmed on the full shingle sets.

A document's sketch keeps, for each of 192 hash functions, the smallest hash of its shingles on an exponential scale
(base 1.001, 16 bits). Sketches of parts merge by taking the larger registers. Two documents of Jaccard similarity s
agree in one register with a chance of about s, and in a band of 6 registers with s**6. They share one of the 48 bands
with a chance of about 0.999 at 0.75, and of about 0.06 at one third, the similarity of pages from one template.

Spark joins documents that share a band into groups and compares their sketches there, by the similarity that the
registers make likely. Only documents that this ties together have their texts compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.clusters import candidate_groups, dealt_in_blocks
from ballotlake.llm.components import connected_components
from ballotlake.llm.tables import corpus_table, not_too_large, stored
from ballotlake.llm.words import mixed, shingle_sets
from ballotlake.session import ship_package

REGISTERS = 192
BANDS, BAND_ROWS = 48, 6
SKETCH_BASE = 1.001
#: Similarity from which documents are linked, in per cent of the union.
SIMILAR_PERCENT = 75
#: Candidates go unless a similarity of SIMILAR_PERCENT is less likely than the best one by this factor's logarithm.
DOUBT = 12.0
#: Least share of equal registers in a candidate pair; a pair at SIMILAR_PERCENT has fewer with a chance below 1e-12.
LEAST_EQUAL = 0.5
#: Sketches in one block of a group, and documents and shingles in one block of a cluster, on average.
BLOCK_SKETCHES, BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2048, 512, 1_000_000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(13).permuted(np.tile(np.arange(REGISTERS), (2, 1)), axis=1).ravel()[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers (one row per set) of non-empty sets of 64-bit hashes."""
    hashes = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1])).astype(np.int64)
    smallest = np.empty((len(sets), REGISTERS), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        smallest[:, i] = np.minimum.reduceat(hashes * factor, starts)
    exponential = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**64.0000001)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SKETCH_BASE)), 0, 65535).astype(np.uint16)


def bands(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit number for each band of each sketch: equal where all registers of a band are."""
    found = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketches), 1))
    for places in _PLACES.T:
        found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + sketches[:, places] + np.uint64(1))
    return found.view(np.int64)


def plausible(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Which `others` can have the similarity for a link with `one`, by the joint likelihood of the registers."""
    share, rest = size / (size + sizes), sizes / (size + sizes)
    most = np.minimum(share / rest, rest / share)
    above, below = (one > others).sum(1), (one < others).sum(1)
    wanted = SIMILAR_PERCENT / 100
    tried = np.linspace(0, 1, 41)[None, :] * most[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (SKETCH_BASE - 1) / SKETCH_BASE) / np.log(SKETCH_BASE), 1e-9)

    def likelihood(s: np.ndarray) -> np.ndarray:
        up, down = chance(share[:, None] - rest[:, None] * s), chance(rest[:, None] - share[:, None] * s)
        same = len(one) - above - below
        return above[:, None] * np.log(up) + below[:, None] * np.log(down) + same[:, None] * np.log(np.maximum(1 - up - down, 1e-9))

    scores = likelihood(tried)
    linked = np.where(tried >= wanted, scores, -np.inf).max(1)
    linked = np.maximum(linked, likelihood(np.minimum(wanted, most)[:, None])[:, 0])
    return (100 * np.minimum(size, sizes) >= SIMILAR_PERCENT * np.maximum(size, sizes)) & (linked >= scores.max(1) - DOUBT)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n_shingles, two 64-bit digests of the whole set, registers) of (id, text)."""
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            full = [s for s in sets if len(s)]
            found = iter(registers(full) if full else ())
            digests = [
                np.array([mixed(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *map(pa.array, digests),
                    pa.array([next(found).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["id", "n_shingles", "digest", "digest2", "registers"],
            )


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, bands) of (id, registers)."""
    for batch in batches:
        keys = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * BANDS, bands(_sketches(batch.column(1))).ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), keys], ["id", "keys"])


def _ties(table: pa.Table, sketches: np.ndarray, sizes: np.ndarray, apart: bool, confirmed: Callable[[int, int], bool]) -> pa.Table:
    """Pairs (a, b) that connect all rows with a shared band, plausible sketches and a confirmation; at most one for each row.

    `apart` leaves out pairs within a block.
    """
    ids, blocks, keys = table["id"].to_numpy(), table["block"].to_numpy(), bands(sketches)
    parent = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        later = np.flatnonzero(parent[i + 1 :] != parent[i]) + i + 1
        if apart:
            later = later[blocks[later] != blocks[i]]
        later = later[(keys[later] == keys[i]).any(1)]
        later = later[(sketches[later] == sketches[i]).mean(1) >= LEAST_EQUAL]
        if len(later):
            later = later[plausible(sketches[i], sketches[later], sizes[i], sizes[later])]
        for j in later:
            if parent[i] != parent[j] and confirmed(i, j):
                parent[parent == parent[j]] = parent[i]
                links.append((ids[i], ids[j]))
    found = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _alike(key: tuple, table: pa.Table) -> pa.Table:
    """Ties between the documents of one pair of blocks by their sketches alone."""
    return _ties(table, _sketches(table["registers"]), table["n_shingles"].to_numpy(), key[1] != key[2], lambda i, j: True)


def _linked(key: tuple, table: pa.Table) -> pa.Table:
    """Links that tie together all similar documents of one pair of blocks, confirmed on their full sets."""
    sets = [s for chunk in table["text"].chunks for _, part in shingle_sets(chunk) for s in part]
    sizes = np.array([len(s) for s in sets])

    def similar(i: int, j: int) -> bool:
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes[j] - common)

    sketches = np.concatenate([registers(sets[i : i + 256]) for i in range(0, len(sets), 256)])
    return _ties(table, sketches, sizes, key[1] != key[2], similar)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of documents (doc_id, text; other columns don't matter).

    Documents whose sets of five-word shingles overlap by 75 % of their union or more are linked; component_id is the
    smallest doc_id that links lead to, and that document is the one kept. A null or empty text has no shingles and
    stays alone. Rows that repeat a doc_id count as one document with several texts. A row without doc_id comes back
    with the component of documents that have the same shingles, else null, and is not kept.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = stored(
        texts.mapInArrow(_sketch, "id long, n_shingles long, digest long, digest2 long, registers binary"), "sketches"
    )
    whole = ["n_shingles", "digest", "digest2"]
    classes = stored(
        sketches.filter("n_shingles > 0 and id is not null").groupBy(*whole).agg(F.min("id").alias("id"), F.min_by("registers", "id").alias("registers")),
        "classes",
    )
    keys = classes.select("id", "registers").mapInArrow(_keyed, "id long, keys array<long>").select("id", F.explode("keys").alias("key"))
    groups = candidate_groups(keys, BLOCK_SKETCHES)
    compared = dealt_in_blocks(classes.select("id", "n_shingles", "registers"), groups, None, BLOCK_SKETCHES, BLOCK_SKETCHES)
    alike = connected_components(compared.groupBy("cluster", "one", "two").applyInArrow(_alike, "a long, b long"))
    clusters = stored(alike, "alike").toDF("id", "cluster")
    dealt = dealt_in_blocks(texts, clusters, classes.select("id", F.col("n_shingles").alias("weight")), BLOCK_DOCUMENTS, BLOCK_SHINGLES)
    links = dealt.groupBy("cluster", "one", "two").applyInArrow(_linked, "a long, b long")

    count = classes.count()
    found = not_too_large(connected_components(links).withColumnRenamed("node", "id"), count)
    named = classes.drop("registers").join(found, "id", "left").select(*whole, F.coalesce("component", "id").alias("component_id"))
    return sketches.drop("registers").join(not_too_large(named, count), whole, "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"),
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, one row per document."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
