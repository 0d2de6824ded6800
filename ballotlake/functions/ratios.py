"""Guarded ratios used by the result tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column, default: float | None = 0.0) -> Column:
    """numerator / denominator as a double, or ``default`` unless the denominator is positive."""
    ratio = numerator.cast("double") / denominator.cast("double")
    guarded = F.when(denominator > 0, ratio)
    return guarded if default is None else guarded.otherwise(F.lit(default))


def vote_share(votes: Column, valid: Column) -> Column:
    """Votes over valid ballots; 0.0 when there is no valid ballot."""
    return safe_ratio(votes, valid)


def turnout(voters: Column, registered: Column) -> Column:
    """Voters over registered; 0.0 when nobody is registered."""
    return safe_ratio(voters, registered)


def label_outcome(party: Column, winner: Column) -> Column:
    """``Won`` when the party is its district's winner, else ``Lost``."""
    return F.when(party == winner, F.lit("Won")).otherwise(F.lit("Lost"))
