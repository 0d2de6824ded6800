"""One model that chooses each district's winner among all parties, from the previous election."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.ratios import turnout, vote_share
from ballotlake.operators.common import place_in_order, seeded_hash

DISTRICT = ["department_code", "district_code"]


def party_shares(results: DataFrame) -> DataFrame:
    """Vote share and turnout per contest and party, from district results with a party label."""
    contest = ["election_year", "election_round", *DISTRICT]
    totals = results.filter(F.col("party_label").isNotNull()).groupBy(*contest, "party_label").agg(
        F.sum("votes").alias("votes"), *[F.max(c).alias(c) for c in ("valid", "voters", "registered")]
    )
    return totals.select(
        *contest, "party_label", vote_share(F.col("votes"), F.col("valid")).alias("share"), turnout(F.col("voters"), F.col("registered")).alias("turnout")
    )


def winner_rows(shares: DataFrame) -> DataFrame:
    """(district, winner, features) for each district of the latest year; features come from the year before it.

    The winner has the greatest share of the district's last round (ties: the smallest label). Features are every party's
    share and the turnout in each round; there are as many as parties and rounds, whatever the number of districts.
    """
    years = [r[0] for r in shares.select("election_year").distinct().orderBy(F.desc("election_year")).limit(2).collect()]
    if len(years) < 2:
        raise ValueError(f"need two presidential years, found {years}")
    order = F.struct(-F.col("election_round"), -F.col("share"), "party_label")
    winners = shares.filter(F.col("election_year") == years[0]).groupBy(*DISTRICT).agg(F.min_by("party_label", order).alias("winner"))
    past = shares.filter(F.col("election_year") == years[1])
    parties = past.select("election_round", "party_label").distinct().orderBy("election_round", "party_label").collect()
    values = [F.max(F.when((F.col("election_round") == r) & (F.col("party_label") == p), F.col("share"))) for r, p in parties]
    values += [F.max(F.when(F.col("election_round") == r, F.col("turnout"))) for r in sorted({r for r, _ in parties})]
    features = past.groupBy(*DISTRICT).agg(F.array(*[F.coalesce(v, F.lit(0.0)) for v in values]).alias("features"))
    none = F.array_repeat(F.lit(0.0), len(values))
    return winners.join(features, DISTRICT, "left").withColumn("features", F.coalesce("features", none))


def predict_winners(rows: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Each district's most probable winner by a multinomial logistic regression fitted without the district's fold.

    Districts are dealt to the folds party by party, in a seeded order, so that a party may have won a single one.
    """
    parties = [r[0] for r in rows.select("winner").distinct().orderBy("winner").collect()]
    if len(parties) < 2:
        raise ValueError(f"need at least two winning parties, found {parties}")
    names = F.array(*[F.lit(p) for p in parties])
    dealt = place_in_order(rows.withColumn("_h", seeded_hash(seed, DISTRICT)), ["winner", "_h", *DISTRICT], "place")
    design = dealt.select(
        *DISTRICT, "winner", array_to_vector("features").alias("raw"), (F.array_position(names, F.col("winner")) - 1).cast("double").alias("label"),
        ((F.col("place") - 1) % folds).alias("fold"),
    ).coalesce(1).sortWithinPartitions(*DISTRICT).checkpoint()  # one row per district; the order keeps sums, and so reruns, equal

    def predicted(fold: int) -> DataFrame:
        train, test = design.filter(F.col("fold") != fold), design.filter(F.col("fold") == fold)
        scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        model = LogisticRegression(family="multinomial", regParam=1.0 / max(train.count(), 1), standardization=False, maxIter=500)
        return Pipeline(stages=[scaler, model]).fit(train).transform(test)

    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(predicted, range(folds)))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.select(
        *DISTRICT, "winner", names[F.col("prediction").cast("int")].alias("prediction"), F.array_max(vector_to_array("probability")).alias("probability")
    )


def party_scores(confusion: DataFrame) -> DataFrame:
    """Precision, recall and support of each party from counts of (true_label, predicted_label); 0.0 for a divisor of 0."""
    hit = F.when(F.col("true_label") == F.col("predicted_label"), F.col("count")).otherwise(0)
    sides = F.array(
        F.struct(F.col("true_label").alias("party_label"), F.col("count").alias("support"), F.lit(0).cast("long").alias("predicted"), hit.alias("hits")),
        F.struct(F.col("predicted_label").alias("party_label"), F.lit(0).cast("long").alias("support"), F.col("count").alias("predicted"), F.lit(0).cast("long").alias("hits")),
    )
    sums = confusion.select(F.inline(sides)).groupBy("party_label").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "hits")])
    return sums.select(
        "party_label", vote_share(F.col("hits"), F.col("predicted")).alias("precision"), vote_share(F.col("hits"), F.col("support")).alias("recall"), "support"
    )
