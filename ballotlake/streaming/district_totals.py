"""Running presidential district totals while station files stream in.

A station's contribution to its district is the counts of its current row.
Each micro-batch upserts the contributions it brought, in a table with a folder
for each department and round: a later version replaces the earlier one and a
repeat changes nothing. Then it counts anew only the departments and rounds it
touched. That table is the state of the stream and progress is checkpointed, so
a restart resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotlake.schemas import PRES_STATIONS, STATION_KEY
from ballotlake.streaming.station_ingest import VERSION, station_stream
from ballotlake.streaming.upserts import changed_areas, read_latest, upsert_batch

#: A department in one round: the part of the tables that a delivered file changes. Stations never leave theirs.
AREA = ["election_year", "election_round", "code_departement"]
COUNTS = ["registered", "voters", "valid", "blank_null"]

CONTRIBUTION_SCHEMA = T.StructType(
    [PRES_STATIONS[c] for c in STATION_KEY]
    + [T.StructField("district_code", T.IntegerType()), *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("area", T.StringType())]
)
_DISTRICT_TOTALS = T.StructType([T.StructField("district_code", T.IntegerType()), *[T.StructField(c, T.LongType()) for c in ("stations", *COUNTS)]])
TOTALS_SCHEMA = T.StructType([*[PRES_STATIONS[c] for c in AREA], T.StructField("districts", T.ArrayType(_DISTRICT_TOTALS))])


def station_contributions(delivered: DataFrame) -> DataFrame:
    """Each station's district and counts (nulls as 0) by its latest version among the delivered rows, and that version."""
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    contribution = F.struct(
        F.col("code_circonscription").cast("int").alias("district_code"),
        z("inscrits").alias("registered"),
        z("votants").alias("voters"),
        z("exprimes").alias("valid"),
        (z("blancs") + z("nuls")).alias("blank_null"),
        *VERSION,
    )
    current = delivered.groupBy(*STATION_KEY).agg(F.max_by(contribution, F.struct(*VERSION)).alias("_current"))
    return current.select(*STATION_KEY, "_current.*", F.concat_ws("-", *AREA).alias("area"))


def update_totals(spark: SparkSession, table: str, changed: DataFrame, batch_id: int) -> None:
    """Store the contributions that a batch changed, then the totals of the departments and rounds they lie in.

    These totals replace the earlier ones as a whole, so a district that loses its last station disappears. Contributions
    that name their version never replace those of a later one; without it, those of the later batch count.
    """
    order = [c for c in VERSION if c in changed.columns]
    upsert_batch(changed, f"{table}/stations", batch_id, STATION_KEY, area="area", order=order)
    areas = changed_areas(spark, f"{table}/stations", batch_id, "area")
    stations = read_latest(spark, f"{table}/stations", changed.schema, STATION_KEY, F.col("area").isin(areas), order)
    districts = stations.groupBy(*AREA, "district_code").agg(F.count("*").alias("stations"), *[F.sum(c).alias(c) for c in COUNTS])
    totals = districts.groupBy(*AREA).agg(F.collect_list(F.struct("district_code", "stations", *COUNTS)).alias("districts"))
    upsert_batch(totals, f"{table}/totals", batch_id, AREA)


def start_district_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the running-totals query over station files arriving under ``source``."""
    writer = (
        station_stream(spark, source, max_files_per_trigger)
        .writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: update_totals(spark, table, station_contributions(df), batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_district_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals as of the last complete micro-batch; stations without a district count in none."""
    totals = read_latest(spark, f"{table}/totals", TOTALS_SCHEMA, AREA)
    return totals.select(*AREA, F.inline("districts")).filter(F.col("district_code").isNotNull())
