"""Jobs over the long results of both election types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotlake.operators import results as res
from ballotlake.plans.municipal import clean_municipal
from ballotlake.plans.presidential import DEFAULT_AREA, clean_presidential
from ballotlake.session import fresh_folder
from ballotlake.sources.csv import read_locale_csv, write_locale_csv
from ballotlake.sources.writers import write_long_results, written_once


def union_results(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Long results of both election types in one table."""
    return res.union_results(clean_presidential(spark, base, area), clean_municipal(spark, base))


def write_union_results(spark: SparkSession, base: str, output: str, area: str = DEFAULT_AREA) -> None:
    """Write both types' long results partitioned by election type and year."""
    write_long_results(union_results(spark, base, area), output)


def results_preview(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Number the rows of each round in key order and print the first five of each."""
    numbered = written_once(res.numbered_results(union_results(spark, base, area)), "numbered-results")
    first = numbered.filter("position <= 5").orderBy("election_type", "election_year", "election_round", "position")
    first.show(first.count(), truncate=False)
    return numbered


def export_locale_csv(spark: SparkSession, base: str, area: str = DEFAULT_AREA, output: str | None = None) -> DataFrame:
    """Write both types' long results as decimal-comma CSV (to ``output`` or a new folder) and read them back."""
    long = res.registered_percentage(union_results(spark, base, area))
    output = output or fresh_folder(spark, "locale-csv")
    write_locale_csv(long, output)
    return read_locale_csv(spark, output, long.schema, multi_line=True)


def contest_statistics(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """One row per contest with its ballot counts."""
    return res.contest_statistics(union_results(spark, base, area))


def turnout_change(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Turnout per contest and its change since the previous election of the type."""
    return res.turnout_change(contest_statistics(spark, base, area))


def candidate_party_history(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Each candidate's years, contests, parties and total votes."""
    return res.candidate_party_history(union_results(spark, base, area))


def check_constraints(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Long-result rows that would break the warehouse constraints."""
    return res.check_constraints(written_once(union_results(spark, base, area), "long-results"))


def write_constraint_violations(spark: SparkSession, base: str, output: str, area: str = DEFAULT_AREA) -> None:
    """Write the constraint violations of the long results as a table."""
    check_constraints(spark, base, area).write.mode("overwrite").parquet(output)
