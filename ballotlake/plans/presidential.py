"""Presidential results jobs: the area's long results, national results and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballotlake.operators import borders
from ballotlake.operators import presidential as pres
from ballotlake.operators import profile as prof
from ballotlake.operators import results as res
from ballotlake.session import fresh_folder
from ballotlake.sources.csv import read_indexed_csv, write_csv
from ballotlake.sources.tables import Tables
from ballotlake.sources.writers import write_long_results, written_once

DEFAULT_AREA = "capitale"


def clean_presidential(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """District results per candidate of one area, in the canonical long shape."""
    t = Tables(spark, base)
    return pres.clean_presidential(t.pres_stations, t.name_aliases, t.surname_parties, area)


def run_clean_presidential(spark: SparkSession, input_dir: str, output_dir: str, area: str = DEFAULT_AREA) -> None:
    """Entry point: read the raw tables of ``input_dir``, write long results partitioned by type and year."""
    write_long_results(clean_presidential(spark, input_dir, area), output_dir)


def national_district_results(spark: SparkSession, base: str) -> DataFrame:
    """Results per candidate of every district of every department."""
    t = Tables(spark, base)
    return pres.national_district_results(t.pres_stations, t.name_aliases, t.surname_parties)


def write_national_district_results(spark: SparkSession, base: str, output: str) -> None:
    """Write national district results partitioned by year."""
    national_district_results(spark, base).write.mode("overwrite").partitionBy("election_year").parquet(output)


def results_on_current_districts(spark: SparkSession, base: str, districts_output: str | None = None) -> DataFrame:
    """Every presidential election on the district borders of the latest one.

    The district of each station is written as a table, to ``districts_output`` or a new folder.
    """
    t = Tables(spark, base)
    districts, output = borders.station_districts(t.pres_stations), districts_output or fresh_folder(spark, "station-districts")
    districts.write.mode("overwrite").parquet(output)
    stored = spark.read.schema(districts.schema).parquet(output)
    return borders.results_on_districts(t.pres_stations, stored, t.name_aliases, t.surname_parties)


def department_party_totals(spark: SparkSession, base: str) -> DataFrame:
    """Votes and share per department, round and party label."""
    return res.department_party_totals(national_district_results(spark, base))


def export_district_wide(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """The area's district results in the wide shape with numbered candidate slots."""
    t = Tables(spark, base)
    return pres.district_wide(t.pres_stations, t.name_aliases, t.surname_parties, area)


def write_district_wide_csv(spark: SparkSession, base: str, output: str, area: str = DEFAULT_AREA) -> None:
    """Export the wide district results as CSV with a header, one folder per round."""
    write_csv(export_district_wide(spark, base, area), output, partition_by=["election_year", "election_round"])


def export_indexed_rounds(spark: SparkSession, base: str, area: str = DEFAULT_AREA, output: str | None = None) -> DataFrame:
    """Write the wide results as one indexed CSV table per year and round (to ``output`` or a new folder), reload them as long results."""
    t = Tables(spark, base)
    wide = pres.with_row_index(pres.district_wide(t.pres_stations, t.name_aliases, t.surname_parties, area, party_fallback=False))
    output, rounds = output or fresh_folder(spark, "indexed-rounds"), ["election_year", "election_round"]
    write_csv(wide, output, rounds, index="row_index")
    columns = [f for f in wide.schema.fields if f.name not in {"row_index", *rounds}]
    schema = StructType([*columns, *[wide.schema[c] for c in rounds]])
    return pres.long_from_wide(read_indexed_csv(spark, output, schema, index="row_index"))


def district_correlations(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Pearson correlations between district-result columns per year and round."""
    return prof.district_correlations(written_once(clean_presidential(spark, base, area), "presidential-results"))
