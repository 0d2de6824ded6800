"""Outcome tables over the loaded vote facts: party results, final rounds, winners, swings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.operators import results as res
from ballotlake.plans.presidential import DEFAULT_AREA
from ballotlake.plans.warehouse import load_warehouse
from ballotlake.schemas import MUNICIPAL, PRESIDENTIAL


def party_results(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Votes, share and turnout per contest and party of the loaded facts."""
    return res.party_results(load_warehouse(spark, base, area))


def final_round(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """The last round held in each district of each election."""
    return res.final_round(party_results(spark, base, area))


def district_winners(spark: SparkSession, base: str, area: str = DEFAULT_AREA, election_type: str = PRESIDENTIAL) -> DataFrame:
    """Winner, share, turnout and margin per district in the latest election of a type."""
    return res.district_winners(party_results(spark, base, area), election_type)


def municipal_district_winners(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Winner, share, turnout and margin per district in the final round of every municipal election."""
    return res.final_round_winners(party_results(spark, base, area).filter(F.col("election_type") == MUNICIPAL))


def last_two_years(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """The two latest years of each election type."""
    return res.last_two_years(load_warehouse(spark, base, area))


def party_share_swing(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """First-round share change per district and party between consecutive elections."""
    return res.party_share_swing(party_results(spark, base, area))
