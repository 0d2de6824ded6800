"""How the national presidential result stood at the end of each delivery day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.functions.names import strip_spaces
from ballotlake.functions.ratios import safe_ratio
from ballotlake.operators.lookups import apply_aliases
from ballotlake.operators.stations import slot_columns, slot_structs
from ballotlake.schemas import STATION_KEY

ROUND = ["election_year", "election_round"]


def daily_changes(stations: DataFrame, aliases: DataFrame) -> DataFrame:
    """What each day adds to a round's result, or takes away: one row per round, day and candidate.

    A delivered row counts from the day it arrives until the day a later version of its station replaces it. Rows that
    are replaced on the same day, repeats included, change nothing and are dropped before the slots are unpivoted.
    Rows with a null ``last_name`` carry the number of stations (``slots``) and their valid ballots (``votes``).
    """
    rows = stations.select(*STATION_KEY, "received_at", "source_file", "exprimes", *slot_columns("nom", "prenom", "voix"))
    versions = Window.partitionBy(*STATION_KEY).orderBy("received_at", "source_file")
    rows = rows.withColumn("as_of", F.to_date("received_at")).withColumn("until", F.lead("as_of").over(versions))
    kept = rows.filter(F.col("until").isNull() | (F.col("until") > F.col("as_of")))

    def entry(last, first, votes):
        return F.struct(last.alias("nom"), first.alias("prenom"), F.coalesce(votes, F.lit(0)).cast("long").alias("votes"))

    none = F.lit(None).cast("string")
    slots = F.transform(F.filter(slot_structs(kept), lambda s: s["nom"].isNotNull()), lambda s: entry(s["nom"], s["prenom"], s["voix"]))
    entries = kept.select(*ROUND, "as_of", "until", F.inline(F.array_append(slots, entry(none, none, F.col("exprimes")))))
    days = F.array(F.struct(F.col("as_of"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("sign")))
    # Sums over the spellings as delivered come first, so that only a handful of rows per file meet the alias table.
    spelled = entries.groupBy(*ROUND, "as_of", "until", "nom", "prenom").agg(F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("slots"))
    signed = spelled.select(*ROUND, "nom", "prenom", "votes", "slots", F.inline(days)).filter(F.col("as_of").isNotNull())
    named = signed.select(
        *ROUND, "as_of", strip_spaces(F.col("nom")).alias("last_name"), strip_spaces(F.col("prenom")).alias("first_name"),
        (F.col("votes") * F.col("sign")).alias("votes"), (F.col("slots") * F.col("sign")).alias("slots"),
    )
    return apply_aliases(named, aliases).groupBy(*ROUND, "as_of", "last_name", "first_name").agg(F.sum("votes").alias("votes"), F.sum("slots").alias("slots"))


def results_timeline(stations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each candidate's votes and share at the end of every day on which rows of the round arrived.

    The windows below run over daily sums: a round has as many rows as days times candidates.
    """
    changes = daily_changes(stations, aliases)
    so_far = Window.partitionBy(*ROUND).orderBy("as_of")
    days = changes.filter(F.col("last_name").isNull()).select(
        *ROUND, "as_of", F.sum("slots").over(so_far).alias("stations"), F.sum("votes").over(so_far).alias("valid")
    )
    changes = changes.filter(F.col("last_name").isNotNull()).withColumn("given", F.coalesce("first_name", F.lit("")))
    changes = changes.withColumn("unnamed", F.col("first_name").isNull()).drop("first_name")
    candidate = ["last_name", "given", "unnamed"]
    grid = changes.select(*ROUND, *candidate).distinct().join(days, ROUND)
    own = Window.partitionBy(*ROUND, *candidate).orderBy("as_of")
    told = grid.join(changes, [*ROUND, "as_of", *candidate], "left").withColumns(
        {"votes": F.coalesce(F.sum("votes").over(own), F.lit(0)), "slots": F.sum("slots").over(own)}
    )
    return told.filter(F.col("slots") > 0).select(
        *ROUND, "as_of", "last_name", F.when(~F.col("unnamed"), F.col("given")).alias("first_name"), "stations", "valid", "votes",
        safe_ratio(F.col("votes"), F.col("valid")).alias("share"),
    )
