"""The typed candidate roster and its reconciliation with the party lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.names import strip_spaces


def roster_entries(lines: DataFrame) -> DataFrame:
    """Roster lines trimmed at both ends, empty ones dropped: (line_no, name)."""
    return lines.select("line_no", strip_spaces(F.col("line")).alias("name")).filter(F.col("name") != "")


def roster_names(lines: DataFrame) -> DataFrame:
    """Distinct trimmed names with how many lines carry each and the first such line."""
    return roster_entries(lines).groupBy("name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), F.min("line_no").cast("long").alias("first_line")
    )


def reconcile_party_lookup(lines: DataFrame, party_lookup: DataFrame) -> DataFrame:
    """Roster lines with no lookup entry ('missing') and lookup rows naming no roster line ('extra').

    Both sides are anti joins against the other side's distinct names, so
    repeated lines or entries are reported as often as they occur.
    """
    entries = roster_entries(lines)
    lookup_names = party_lookup.select(F.col("full_name").alias("name")).distinct()
    roster = entries.select("name").distinct()
    missing = entries.join(lookup_names, "name", "left_anti").select(
        F.lit("missing").alias("status"), "name", F.lit(None).cast("string").alias("party_label")
    )
    extra = (
        party_lookup.join(roster, party_lookup["full_name"] == roster["name"], "left_anti")
        .select(F.lit("extra").alias("status"), F.col("full_name").alias("name"), "party_label")
    )
    return missing.unionByName(extra)
