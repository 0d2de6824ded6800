"""All presidential elections on the district borders of the latest one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.operators.presidential import district_results, result_columns
from ballotlake.operators.stations import current_rows
from ballotlake.schemas import STATION, STATION_KEY

COMMUNE = ["code_departement", "code_commune"]


def station_districts(stations: DataFrame) -> DataFrame:
    """The district in which each station of any year lies in the latest election: (station, district_code).

    A station's own row in that election counts, of its last round with a district number. Other stations lie where most
    stations of their commune lie (ties: the smallest number), or nowhere (null) if none of these has a district.
    """
    latest = stations.agg(F.max("election_year")).first()[0]
    rows = stations.select(*STATION_KEY, "received_at", "source_file", "code_circonscription").repartition(*STATION)
    known = (F.col("election_year") == F.lit(latest)) & F.col("code_circonscription").isNotNull()
    own = current_rows(rows, columns=["code_circonscription"]).groupBy(*STATION).agg(
        F.max_by("code_circonscription", F.when(known, F.col("election_round"))).alias("own")
    )
    sizes = own.filter(F.col("own").isNotNull()).groupBy(*COMMUNE, "own").count()
    most = sizes.groupBy(*COMMUNE).agg(F.max_by("own", F.struct("count", -F.col("own"))).alias("most"))
    return own.join(most, COMMUNE, "left").select(*STATION, F.coalesce("own", "most").alias("district_code"))


def results_on_districts(stations: DataFrame, districts: DataFrame, aliases: DataFrame, surnames: DataFrame) -> DataFrame:
    """Results per candidate of every election, each station counted in its district of ``districts``.

    Stations without a district form one group per department, so that no vote is lost. Delivered rows are shuffled by
    station, which serves both the choice of current rows and the join with the districts.
    """
    columns = result_columns()
    rows = stations.select(*STATION_KEY, "received_at", "source_file", *columns).repartition(*STATION)
    current = current_rows(rows, columns=columns).drop("code_circonscription")
    placed = current.join(districts, STATION, "left")
    results = district_results(placed, aliases, surnames, ["code_departement", "district_code"])
    return results.select(
        "election_year", "election_round", F.col("code_departement").alias("department_code"), "district_code", "last_name", "first_name",
        "party_label", "registered", "voters", "valid", "blank_null", "votes",
    )
