"""Lookups: family-name spelling fixes, party by family name and party by full name.

The lookup joins carry no broadcast hint: Spark broadcasts a lookup whose size in bytes is under
``spark.sql.autoBroadcastJoinThreshold``, by its file statistics or at run time, and shuffles a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_aliases(df: DataFrame, aliases: DataFrame, column: str = "last_name") -> DataFrame:
    """Replace ``column`` by the alias's canonical spelling on an exact, whole-value match.

    One pass, no chains: a canonical value is never looked up again.
    """
    fixes = aliases.select(F.col("variant").alias("_variant"), F.col("canonical").alias("_canonical"))
    return (
        df.join(fixes, df[column] == fixes["_variant"], "left")
        .withColumn(column, F.coalesce(F.col("_canonical"), F.col(column)))
        .drop("_variant", "_canonical")
    )


def harmonize_names(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """For distinct family names: their canonical spelling and whether it changed."""
    fixes = aliases.select(F.col("variant").alias("_variant"), F.col("canonical").alias("_canonical"))
    return (
        names.select("last_name")
        .distinct()
        .join(fixes, F.col("last_name") == F.col("_variant"), "left")
        .select(
            "last_name",
            F.coalesce(F.col("_canonical"), F.col("last_name")).alias("canonical"),
        )
        .withColumn("changed", ~F.col("canonical").eqNullSafe(F.col("last_name")))
    )


def attach_surname_party(df: DataFrame, surnames: DataFrame, column: str = "last_name") -> DataFrame:
    """Add ``party_label`` from the family-name lookup; a miss gives null."""
    lookup = surnames.select(F.col("last_name").alias("_sp_name"), F.col("party_label").alias("_sp_label"))
    return (
        df.join(lookup, df[column] == lookup["_sp_name"], "left")
        .withColumn("party_label", F.col("_sp_label"))
        .drop("_sp_name", "_sp_label")
    )


def distinct_party_lookup(party_lookup: DataFrame) -> DataFrame:
    """The full-name lookup with repeated entries counted once."""
    return party_lookup.dropDuplicates(["full_name"])


def attach_full_name_party(df: DataFrame, party_lookup: DataFrame, name_col: str = "lookup_name") -> DataFrame:
    """Add ``party_label`` by exact full-name match; a miss gives null."""
    lookup = distinct_party_lookup(party_lookup).select(
        F.col("full_name").alias("_pl_name"), F.col("party_label").alias("_pl_label")
    )
    return (
        df.join(lookup, df[name_col] == lookup["_pl_name"], "left")
        .withColumn("party_label", F.col("_pl_label"))
        .drop("_pl_name", "_pl_label")
    )
