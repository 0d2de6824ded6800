"""Streaming ingest of municipal workbook rows into current long results.

Rows repeated across batches (same workbook and sheet row) are dropped by
streaming deduplication. Each remaining station row becomes one
contest-count row plus one row per candidate cell (names cleaned and
harmonised in the stream), and a single stateful aggregation sums both kinds
per contest and name. Update mode emits the changed sums, upserted into a
batch-versioned table; reading it back joins the contest counts to the
candidate sums and attaches the party, giving the same rows as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotlake.operators.lookups import apply_aliases, attach_full_name_party
from ballotlake.operators.municipal import CONTEST, blank_null, with_names
from ballotlake.schemas import MUNI_STATIONS, MUNICIPAL
from ballotlake.streaming.upserts import read_latest, upsert_batch

KEY = [*CONTEST, "kind", "last_name", "first_name"]
SUMS = ["votes", "registered", "voters", "valid", "blank_null"]
SUMS_SCHEMA = T.StructType(
    [
        T.StructField("annee", T.IntegerType()),
        T.StructField("tour", T.IntegerType()),
        T.StructField("num_circ", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in SUMS],
    ]
)


def municipal_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Municipal station rows arriving under ``source``, read with the explicit schema."""
    reader = spark.readStream.schema(MUNI_STATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def contest_and_candidate_sums(stream: DataFrame, aliases: DataFrame) -> DataFrame:
    """Running sums per contest ('contest' rows) and per contest and candidate ('candidate' rows)."""
    rows = stream.dropDuplicates(["workbook", "sheet_row"]).filter(F.col("num_circ").isNotNull())
    zero = F.lit(0).cast("long")
    contest = rows.select(
        *CONTEST,
        F.lit("contest").alias("kind"),
        F.lit("").alias("last_name"),
        F.lit("").alias("first_name"),
        F.lit(None).cast("long").alias("votes"),
        F.coalesce(F.col("nb_inscr"), zero).alias("registered"),
        F.coalesce(F.col("nb_votant"), zero).alias("voters"),
        F.coalesce(F.col("nb_exprim"), zero).alias("valid"),
        blank_null().cast("long").alias("blank_null"),
    )
    cells = apply_aliases(with_names(rows.select(*CONTEST, F.inline("candidates"))), aliases, "last_name")
    candidate = cells.select(
        *CONTEST,
        F.lit("candidate").alias("kind"),
        "last_name",
        "first_name",
        F.coalesce(F.col("votes"), zero).alias("votes"),
        *[F.lit(None).cast("long").alias(c) for c in ["registered", "voters", "valid", "blank_null"]],
    )
    return contest.unionByName(candidate).groupBy(*KEY).agg(*[F.sum(c).cast("long").alias(c) for c in SUMS])


def start_municipal_ingest(spark: SparkSession, source: str, aliases: DataFrame, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the municipal ingest query; changed sums are upserted into ``table`` per batch."""
    sums = contest_and_candidate_sums(municipal_stream(spark, source, max_files_per_trigger), aliases)
    writer = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: upsert_batch(df, table, batch_id, KEY))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_municipal_results(spark: SparkSession, table: str, party_lookup: DataFrame) -> DataFrame:
    """Current municipal long results from the upserted sums."""
    sums = read_latest(spark, table, SUMS_SCHEMA, KEY)
    contests = sums.filter(F.col("kind") == "contest").select(
        *CONTEST, "registered", "voters", "valid", "blank_null"
    )
    cands = sums.filter(F.col("kind") == "candidate").select(*CONTEST, "last_name", "first_name", "votes")
    named = cands.join(contests, CONTEST, "inner").withColumn("lookup_name", F.concat_ws(" ", "last_name", "first_name"))
    return attach_full_name_party(named, party_lookup).select(
        F.lit(MUNICIPAL).alias("election_type"),
        F.col("annee").alias("election_year"),
        F.col("tour").alias("election_round"),
        F.col("num_circ").alias("district_code"),
        "last_name",
        "first_name",
        "party_label",
        "registered",
        "voters",
        "valid",
        "blank_null",
        "votes",
    )
