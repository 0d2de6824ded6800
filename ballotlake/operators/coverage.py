"""Stations that reported one round of an election but not another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.operators.stations import current_rows
from ballotlake.schemas import STATION


def delivered_rounds(stations: DataFrame) -> DataFrame:
    """Per year and department: the rounds that it delivered (``delivered``) and those that anyone did (``held``)."""
    departments = stations.groupBy("election_year", "code_departement").agg(F.collect_set("election_round").alias("delivered"))
    years = departments.groupBy("election_year").agg(F.array_distinct(F.flatten(F.collect_list("delivered"))).alias("held"))
    return departments.join(years, "election_year")


def missing_stations(stations: DataFrame) -> DataFrame:
    """One row per station and held round without it, if the station reported another round of that year.

    District and registered voters are those of the other round (the greatest one, should there be several).
    ``department_delivered`` is false where the whole department is missing from the round. Rows are shuffled once, by
    year and station: a station's current rows and its rounds come from the same partitions.
    """
    station = ["election_year", *STATION]
    columns = [*station, "election_round", "received_at", "source_file", "code_circonscription", "inscrits"]
    current = current_rows(stations.select(*columns).repartition(*station), columns=["code_circonscription", "inscrits"])
    reported = current.groupBy(*station).agg(
        F.collect_set("election_round").alias("reported"),
        F.max_by(F.struct("code_circonscription", "inscrits"), "election_round").alias("other"),
    )
    rounds = reported.join(delivered_rounds(stations), ["election_year", "code_departement"])
    return rounds.withColumn("election_round", F.explode(F.array_except("held", "reported"))).select(
        "election_year", "election_round", *STATION,
        F.col("other.code_circonscription").alias("district_code"),
        F.col("other.inscrits").alias("registered"),
        F.array_contains("delivered", F.col("election_round")).alias("department_delivered"),
    )
