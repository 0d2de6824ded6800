"""Municipal jobs: cells, headers, checks, long results and the candidate roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.functions.names import strip_spaces
from ballotlake.operators import lookups as lk
from ballotlake.operators import municipal as mu
from ballotlake.operators import roster as ro
from ballotlake.operators.stations import filled_slots, slot_columns
from ballotlake.sources.tables import Tables
from ballotlake.sources.text import write_name_list
from ballotlake.sources.writers import write_long_results


def municipal_candidate_cells(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct station row and candidate cell, empty cells kept."""
    return mu.candidate_cells(Tables(spark, base).muni_stations)


def clean_candidate_headers(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct header cleaned into full, family and given names."""
    return mu.clean_candidate_headers(Tables(spark, base).muni_stations)


def municipal_station_balances(spark: SparkSession, base: str) -> DataFrame:
    """Station rows breaking a ballot identity, with their flags."""
    return mu.municipal_station_balances(Tables(spark, base).muni_stations)


def quarantine_municipal_balances(spark: SparkSession, base: str, passed_output: str, quarantine_output: str) -> None:
    """Write passing station rows and failing ones (with flags) to separate tables."""
    passing, failing = mu.split_municipal_balances(Tables(spark, base).muni_stations)
    passing.write.mode("overwrite").parquet(passed_output)
    failing.write.mode("overwrite").parquet(quarantine_output)


def workbook_header_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per workbook: its names, names of its contest it lacks, junk columns and column order."""
    return mu.workbook_header_audit(Tables(spark, base).muni_stations)


def lookup_municipal_party(spark: SparkSession, base: str) -> DataFrame:
    """Party of each distinct cleaned municipal candidate, names harmonised first."""
    t = Tables(spark, base)
    return mu.lookup_municipal_party(t.muni_stations, t.name_aliases, t.party_lookup)


def clean_municipal(spark: SparkSession, base: str) -> DataFrame:
    """Municipal district results per candidate in the canonical long shape."""
    t = Tables(spark, base)
    return mu.clean_municipal(t.muni_stations, t.name_aliases, t.party_lookup)


def run_clean_municipal(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Entry point: read the raw tables of ``input_dir``, write long results partitioned by type and year."""
    write_long_results(clean_municipal(spark, input_dir), output_dir)


def candidate_roster(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cleaned names of all workbook headers."""
    return mu.candidate_roster(Tables(spark, base).muni_stations)


def write_candidate_roster(spark: SparkSession, base: str, output: str) -> None:
    """Write the roster as UTF-8 text, one name per line, in code-point order."""
    write_name_list(candidate_roster(spark, base), "name", output)


def roster_names(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed non-empty roster names with their line counts."""
    return ro.roster_names(Tables(spark, base).roster_lines)


def write_roster_names(spark: SparkSession, base: str, output: str) -> None:
    """Write the trimmed roster names sorted, one per line."""
    write_name_list(roster_names(spark, base), "name", output)


def reconcile_party_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Roster names without a party entry and entries naming no roster candidate."""
    t = Tables(spark, base)
    return ro.reconcile_party_lookup(t.roster_lines, t.party_lookup)


def harmonize_last_names(spark: SparkSession, base: str) -> DataFrame:
    """Spelling fixes applied to every distinct family name of both election types."""
    t = Tables(spark, base)
    pres_names = filled_slots(t.pres_stations.select(*slot_columns("nom")), []).select(strip_spaces(F.col("nom")).alias("last_name"))
    muni_names = mu.clean_candidate_headers(t.muni_stations).select("last_name")
    return lk.harmonize_names(pres_names.unionByName(muni_names), t.name_aliases)
