"""Folds, splits, weights, scaling, baseline and the logistic fit on invented training rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotlake.operators import learning as ml

SCHEMA = "district_code int, party_label string, winning_party string, share double, turnout double"


@pytest.fixture()
def table(spark):
    rng = np.random.default_rng(3)
    rows = []
    for d in range(1, 31):
        for j, p in enumerate(["A", "B", "C", "D"]):
            won = "Won" if j == d % 4 else "Lost"
            rows.append((d, p, won, float(rng.random()) + (1.0 if won == "Won" else 0.0), float(rng.random())))
    return spark.createDataFrame(rows, SCHEMA)


def test_folds_are_balanced_and_reproducible(table):
    folds = ml.stratified_folds(table, seed=42).collect()
    again = ml.stratified_folds(table.repartition(9), seed=42).collect()
    assert sorted(map(tuple, folds)) == sorted(map(tuple, again))
    for cls in ("Won", "Lost"):
        sizes = Counter(r["fold"] for r in folds if r["winning_party"] == cls)
        assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_small_class_limits_folds_and_tiny_class_fails(spark):
    rows = [(i, "A", "Won" if i < 3 else "Lost", 0.0, 0.0) for i in range(23)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r["fold"] for r in ml.stratified_folds(df).collect()} == {0, 1, 2}
    with pytest.raises(ValueError):
        ml.stratified_folds(df.filter("district_code <> 1 AND district_code <> 2"))


def test_split_keeps_class_proportions(table):
    split = ml.stratified_split(table, "0.25", 42).collect()
    n = len(split)
    n_test = math.ceil(0.25 * n)
    test = [r for r in split if r["part"] == "test"]
    assert len(test) == n_test
    for cls in ("Won", "Lost"):
        n_c = sum(1 for r in split if r["winning_party"] == cls)
        t_c = sum(1 for r in test if r["winning_party"] == cls)
        assert t_c in (n_test * n_c // n, n_test * n_c // n + 1)


def test_balanced_weights_sum_per_class(table):
    w = ml.balanced_class_weights(table).collect()
    n = len(w)
    assert sum(r["weight"] for r in w) == pytest.approx(n)
    for cls in ("Won", "Lost"):
        assert sum(r["weight"] for r in w if r["winning_party"] == cls) == pytest.approx(n / 2)


def test_standardized_features_have_mean_zero(table):
    values = ml.standardize_features(table)
    stats = values.groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect()
    assert {r["feature"] for r in stats} == {"district_code", "share", "turnout"}
    for r in stats:
        assert abs(r["m"]) < 1e-9 and r["s"] == pytest.approx(1.0)


def test_majority_baseline(table):
    row = ml.majority_baseline_scores(table).first()
    assert row["majority_label"] == "Lost"
    assert row["accuracy"] == pytest.approx(0.75)
    assert row["f1_weighted"] == pytest.approx(0.75 * 2 * 90 / (120 + 90))


def test_validation_reasons(spark, table):
    assert ml.validate_training_set(table).first()["ok"]
    empty = spark.createDataFrame([], SCHEMA)
    assert ml.validate_training_set(empty).first()["reason"] == "empty"
    unlabelled = table.withColumn("winning_party", F.lit(None).cast("string"))
    assert ml.validate_training_set(unlabelled).first()["reason"] == "no_target"
    assert ml.validate_training_set(table.filter("winning_party = 'Lost'")).first()["reason"] == "one_class"
    one_won = table.filter("winning_party = 'Lost' OR district_code = 1")
    assert ml.validate_training_set(one_won).first()["reason"] == "small_class"


def newton_logistic(x, y, iters=100):
    """Minimiser of 0.5 |w|^2 + sum log(1 + exp(-(2y-1)(w.x + b))), b unpenalised."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = xa.T @ (p - y) + reg @ theta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + reg
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_logistic_coefficients_match_newton(table):
    coefs = {r["term"]: r["coefficient"] for r in ml.logistic_coefficients(table).collect()}
    pdf = table.toPandas()
    num = pdf[["district_code", "share", "turnout"]].astype(float)
    x_num = ((num - num.mean()) / num.std(ddof=0)).to_numpy()
    x_cat = np.stack([(pdf["party_label"] == p).astype(float).to_numpy() for p in ["A", "B", "C", "D"]], axis=1)
    theta = newton_logistic(np.hstack([x_num, x_cat]), (pdf["winning_party"] == "Won").astype(float).to_numpy())
    names = ["district_code", "share", "turnout", "party=A", "party=B", "party=C", "party=D", "intercept"]
    for name, value in zip(names, theta):
        assert coefs[name] == pytest.approx(value, abs=1e-4)


def test_out_of_fold_predicts_each_row_once_and_learns_a_separable_set(table):
    settings = ml.ModelSettings(rf_trees=20, gbt_rounds=10, parallelism=4)
    separable = table.withColumn("share", F.when(F.col("winning_party") == "Won", 10.0).otherwise(-10.0))
    preds = ml.out_of_fold_predictions(separable, settings=settings).cache()
    per_model = preds.groupBy("model").agg(F.count("*").alias("n"), F.count_distinct("district_code", "party_label").alias("k"))
    assert {r["model"]: (r["n"], r["k"]) for r in per_model.collect()} == {m: (120, 120) for m in ml.MODEL_NAMES}
    scores = {r["model"]: r["accuracy"] for r in ml.scores(preds).collect()}
    assert all(v == 1.0 for v in scores.values())
    grid = ml.confusion_matrix(preds, ["Lost", "Won"]).collect()
    assert len(grid) == 12 and {r["count"] for r in grid if r["true_label"] != r["predicted_label"]} == {0}


@pytest.mark.parametrize("classes", [["Lost", "Won"], ["Lost", "Tied", "Won"]])
def test_tree_models_find_a_split_among_many_values(spark, classes):
    # Made-up rows: only the share decides the class, and it takes 240 different values.
    rows = [(i, "G", classes[i * len(classes) // 240], float(i)) for i in range(240)]
    train = spark.createDataFrame(rows, "district_code int, party_label string, winning_party string, share double")
    settings = ml.ModelSettings(rf_trees=20, gbt_rounds=5, gbt_subsample=1.0, gbt_feature_fraction="all")
    for model in ("Random Forest", "Boosted Trees"):
        got = ml.fit_and_predict(model, train, train, classes, 1, settings).collect()
        assert len(got) == 240 and all(r.prediction == r.label for r in got)


def test_holdout_predicts_exactly_the_test_part(spark):
    rows = [(i, "G", "Won" if i % 4 == 0 else "Lost", float(i % 4)) for i in range(40)]
    train = spark.createDataFrame(rows, "district_code int, party_label string, winning_party string, share double")
    got = ml.holdout_predictions(train, models=["Logistic Regression"])
    test = ml.stratified_split(train).filter("part = 'test'")
    assert sorted(r.district_code for r in got.collect()) == sorted(r.district_code for r in test.collect())
