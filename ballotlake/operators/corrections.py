"""Late correction files: the contests that they can change, and the vote facts that they did change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlake.schemas import CONTEST_KEY, PRESIDENTIAL, STATION_KEY

FIGURES = ["votes", "voters", "valid"]


def is_correction() -> Column:
    """Whether a delivered station row comes from a correction file."""
    return F.col("source_file").endswith("_rectif.csv")


def corrected_contests(stations: DataFrame) -> DataFrame:
    """Keys of the contests in which any delivered version of a corrected station lies; no other contest can change."""
    corrected = stations.filter(is_correction()).select(*STATION_KEY).distinct()
    versions = stations.select(*STATION_KEY, "code_circonscription").join(corrected, STATION_KEY, "left_semi")
    return versions.filter(F.col("code_circonscription").isNotNull()).select(
        F.lit(PRESIDENTIAL).alias("election_type"), "election_year", "election_round", F.col("code_circonscription").alias("district_code")
    ).distinct()


def changed_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Vote facts whose votes, voters or valid ballots differ between two states of a warehouse, with both figures."""
    key = [*CONTEST_KEY, "candidate_id"]

    def state(facts: DataFrame, name: str) -> DataFrame:
        return facts.select(*key, F.struct("last_name", "first_name").alias(f"name_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in FIGURES])

    both = state(before, "before").join(state(after, "after"), key, "full")
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in FIGURES]
    change = F.when(F.col("name_before").isNull(), "added").when(F.col("name_after").isNull(), "removed").otherwise("updated")
    return both.filter((change != "updated") | ~(same[0] & same[1] & same[2])).select(
        *CONTEST_KEY, F.coalesce("name_after", "name_before").alias("name"), change.alias("change"),
        *[f"{c}_{state}" for c in FIGURES for state in ("before", "after")],
    ).select(*CONTEST_KEY, "name.*", "change", *[f"{c}_{state}" for c in FIGURES for state in ("before", "after")])
