"""Finds family names that are probably two spellings of one candidate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.names import clean_candidate_name, fold_name, split_first_name, split_last_name, strip_spaces
from ballotlake.operators.stations import slot_columns, slot_structs


def named_candidates(stations: DataFrame, muni: DataFrame) -> DataFrame:
    """(first_name, last_name, rows): how many delivered rows of both election types name each candidate.

    All stations of a delivery list the same candidates, so rows are first counted by their list of names as delivered;
    names are cleaned once per list. A row counts once for a candidate that it names twice.
    """
    def cleaned(last: Column, first: Column) -> Column:
        return F.struct(last.alias("last_name"), first.alias("first_name"))

    slots = F.transform(slot_structs(stations.select(*slot_columns("nom", "prenom"))), lambda s: F.struct(s["nom"], s["prenom"]))
    ballots = stations.select(slots.alias("names")).groupBy("names").count()
    ballots = ballots.withColumn("names", F.transform("names", lambda s: cleaned(strip_spaces(s["nom"]), strip_spaces(s["prenom"]))))
    headers = muni.select(F.transform("candidates", lambda c: c["header"]).alias("names")).groupBy("names").count()
    full = F.transform("names", clean_candidate_name)
    headers = headers.withColumn("names", F.transform(full, lambda n: cleaned(split_last_name(n), split_first_name(n))))
    each = ballots.unionAll(headers).select("count", F.inline(F.array_distinct("names")))
    # Comparing with '' also drops null parts.
    return each.filter("last_name != '' AND first_name != ''").groupBy("first_name", "last_name").agg(F.sum("count").alias("rows"))


def _shortened(folded: Column) -> Column:
    """A name and all forms of it that lack one letter: names one edit apart have one of these in common."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(folded)), lambda i: F.concat(F.substr(folded, F.lit(1), i), F.substr(folded, i + 2))))


def suggest_aliases(candidates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pairs of family names with the same given name that are equal but for case and accents, or one letter apart.

    ``candidates`` has the columns first_name, last_name and rows. Pairs meet in an equi-join on their shortened forms;
    the edit distance then drops those that only share such a form. ``known`` tells whether the spelling fixes already
    make the two names one.
    """
    fixes = aliases.select(F.col("variant").alias("last_name"), "canonical")
    named = candidates.join(fixes, "last_name", "left").withColumn("canonical", F.coalesce("canonical", "last_name"))
    named = named.withColumn("folded", fold_name(F.col("last_name")))
    keyed = named.select("first_name", F.explode(_shortened(F.col("folded"))).alias("form"), F.struct("last_name", "folded", "canonical", "rows").alias("a"))
    pairs = keyed.join(keyed.withColumnRenamed("a", "b"), ["first_name", "form"]).filter("a.last_name < b.last_name").drop("form").distinct()
    apart = F.levenshtein("a.folded", "b.folded")
    return pairs.filter(apart <= 1).select(
        "first_name", F.col("a.last_name").alias("name_a"), F.col("b.last_name").alias("name_b"),
        F.when(apart == 0, "accent").otherwise("letter").alias("reason"),
        F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"), (F.col("a.canonical") == F.col("b.canonical")).alias("known"),
    )
