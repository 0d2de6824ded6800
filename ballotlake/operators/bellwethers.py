"""Stations whose results have been closest to the national ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlake.operators.common import place_in_order
from ballotlake.operators.stations import candidate_codes, coded_slots, current_rows
from ballotlake.schemas import STATION, STATION_KEY

ROUND = ["election_year", "election_round"]


def station_gaps(stations: DataFrame, aliases: DataFrame, national: DataFrame) -> DataFrame:
    """Half the summed distance between a station's shares and the ``national`` ones, per station and round.

    ``national`` has one row per round and candidate (``share``); best a stored table. Candidates that a station lacks need no
    rows: their shares are those of the round less those of the candidates that it has. Every delivered row gets its gap
    before the current ones are chosen, so that no votes are shuffled.
    """
    rows = coded_slots(stations, candidate_codes(stations, aliases), ["exprimes"])
    share = F.struct(F.xxhash64("last_name", "first_name").alias("code"), "share")
    rounds = national.groupBy(*ROUND).agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("_all"), F.map_from_entries(F.collect_list(share)).alias("_shares"))
    told = rows.join(F.broadcast(rounds), ROUND, "left")

    def farther(code: Column, votes: Column) -> Column:
        national_share = F.col("_shares")[code]
        return F.coalesce(F.abs(F.try_divide(votes, F.col("exprimes")) - national_share) - national_share, F.lit(0.0))

    def summed(code: Column) -> Column:
        return F.aggregate(F.zip_with("codes", "votes", lambda c, v: F.when(c == code, v).otherwise(0)), F.lit(0).cast("long"), lambda a, v: a + v)

    # Votes need summing only where a candidate fills several slots.
    once = F.size(F.array_distinct("codes")) == F.size("codes")
    parts = F.when(once, F.zip_with("codes", "votes", farther)).otherwise(F.transform(F.array_distinct("codes"), lambda c: farther(c, summed(c))))
    own = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)
    gaps = told.select(*STATION_KEY, "received_at", "source_file", "exprimes", ((F.coalesce("_all", F.lit(0.0)) + own) / 2).alias("gap"))
    return current_rows(gaps.repartition(*STATION), columns=["exprimes", "gap"]).filter(F.col("exprimes") > 0).select(*STATION_KEY, "gap")


def bellwether_stations(gaps: DataFrame) -> DataFrame:
    """Stations placed by the number of their rounds (more first), then by their mean gap.

    Mean gaps that agree in ten decimals count as equal, so that the order in which Spark adds numbers moves no station;
    department, commune and station code decide between them.
    """
    stations = gaps.groupBy(*STATION).agg(F.count(F.lit(1)).cast("int").alias("rounds"), F.avg("gap").alias("mean_gap"), F.max("gap").alias("worst_gap"))
    return place_in_order(stations, [F.desc("rounds"), F.round("mean_gap", 10), *STATION])
