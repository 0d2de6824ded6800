"""Training-table and model-comparison jobs over a freshly loaded warehouse."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlake.operators import learning as ml
from ballotlake.operators import training as tr
from ballotlake.operators import winning_party as wp
from ballotlake.operators.results import party_results
from ballotlake.plans.presidential import DEFAULT_AREA, national_district_results
from ballotlake.plans.warehouse import load_warehouse
from ballotlake.schemas import MUNICIPAL, PRESIDENTIAL
from ballotlake.session import checkpoint_root, fresh_folder
from ballotlake.sources.writers import written_once


def run_build_training_set(spark: SparkSession, base: str, output: str, target_type: str = PRESIDENTIAL,
                           secondary_type: str = MUNICIPAL, area: str = DEFAULT_AREA,
                           past_only: bool = False) -> DataFrame:
    """Entry point: load ``base``, write the training table to ``output`` and return it read back.

    Reading the written table back gives the model jobs a short lineage.
    """
    facts = load_warehouse(spark, base, area)
    table = tr.build_training_set(facts, target_type, secondary_type, past_only)
    table.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def build_training_set(spark: SparkSession, base: str, target_type: str = PRESIDENTIAL,
                       secondary_type: str = MUNICIPAL, area: str = DEFAULT_AREA) -> DataFrame:
    """District x party rows of the latest target election, labelled, with past features."""
    return run_build_training_set(spark, base, fresh_folder(spark, "training"), target_type, secondary_type, area)


def validate_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Whether the training set can be used for classification, and its fold count."""
    return ml.validate_training_set(build_training_set(spark, base))


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and share per target class."""
    return ml.class_counts(build_training_set(spark, base))


def stratified_folds(spark: SparkSession, base: str, seed: int = 42, folds: int = 5) -> DataFrame:
    """Fold of every training row, balanced within classes."""
    return ml.stratified_folds(build_training_set(spark, base), seed, folds).select(
        *ml.KEY, ml.TARGET, "fold"
    )


def stratified_split(spark: SparkSession, base: str, test_size: str = "0.25", seed: int = 42) -> DataFrame:
    """Train or test part of every training row, class proportions kept."""
    return ml.stratified_split(build_training_set(spark, base), test_size, seed).select(*ml.KEY, ml.TARGET, "part")


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Standardised numeric training values, one row per row and feature."""
    return ml.standardize_features(build_training_set(spark, base))


def balanced_class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced class weight of every training row."""
    return ml.balanced_class_weights(build_training_set(spark, base))


def majority_baseline_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of always predicting the most frequent class."""
    return ml.majority_baseline_scores(build_training_set(spark, base))


def logistic_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the penalised logistic regression on all training rows."""
    return ml.logistic_coefficients(build_training_set(spark, base))


def out_of_fold_predictions(spark: SparkSession, base: str, seed: int = 42, folds: int = 5,
                            settings: ml.ModelSettings | None = None) -> DataFrame:
    """Each row predicted by each model fitted without its fold."""
    train = build_training_set(spark, base)
    ml.require_valid(train)
    return ml.out_of_fold_predictions(train, seed, folds, settings)


def holdout_predictions(spark: SparkSession, base: str, test_size: str = "0.25", seed: int = 42,
                        settings: ml.ModelSettings | None = None) -> DataFrame:
    """Test-part rows predicted by each model fitted on the train part."""
    train = build_training_set(spark, base)
    ml.require_valid(train)
    return ml.holdout_predictions(train, test_size, seed, settings)


def confusion_matrix(spark: SparkSession, base: str, seed: int = 42, folds: int = 5,
                     settings: ml.ModelSettings | None = None) -> DataFrame:
    """True against predicted class counts per model over out-of-fold predictions."""
    train = build_training_set(spark, base)
    ml.require_valid(train)
    classes = sorted(ml.class_sizes(train))
    return ml.confusion_matrix(ml.out_of_fold_predictions(train, seed, folds, settings), classes)


def run_compare_models(spark: SparkSession, base: str, target_type: str = PRESIDENTIAL,
                       secondary_type: str = MUNICIPAL, test_size: str | float = 0.0, seed: int = 42,
                       folds: int = 5, settings: ml.ModelSettings | None = None,
                       output: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Entry point: validate, predict (cross-validated, or hold-out when ``test_size > 0``),
    score and rank the three models. Returns (ranking, confusion matrices); with
    ``output`` both are written there as ``ranking`` and ``confusion``."""
    train = run_build_training_set(spark, base, fresh_folder(spark, "training"), target_type, secondary_type)
    ml.require_valid(train)
    classes = sorted(ml.class_sizes(train))
    if float(test_size) > 0:
        preds = ml.holdout_predictions(train, test_size, seed, settings)
    else:
        preds = ml.out_of_fold_predictions(train, seed, folds, settings)
    preds = preds.cache()
    ranking = ml.rank_models(ml.scores(preds))
    confusion = ml.confusion_matrix(preds, classes)
    if output:
        ranking.write.mode("overwrite").parquet(f"{output}/ranking")
        confusion.write.mode("overwrite").parquet(f"{output}/confusion")
    return ranking, confusion


def compare_models(spark: SparkSession, base: str, settings: ml.ModelSettings | None = None) -> DataFrame:
    """Models ranked by cross-validated weighted F1, then accuracy."""
    ranking, _ = run_compare_models(spark, base, settings=settings)
    return ranking.select("model", F.col("accuracy").cast("double"), F.col("f1_weighted").cast("double"))


def tune_models(spark: SparkSession, base: str, seed: int = 42, folds: int = 5, settings: ml.ModelSettings | None = None,
                tried: dict[str, list[tuple]] | None = None) -> DataFrame:
    """Cross-validated scores of several settings of each compared model, the best one marked.

    All settings share the same folds. ``tried`` gives the values to try besides ``settings`` (by default ``ml.TRIED``).
    """
    settings = settings or ml.ModelSettings()
    train = build_training_set(spark, base)
    ml.require_valid(train)

    def predicted(candidate: tuple[str, str, ml.ModelSettings]) -> DataFrame:
        model, text, own = candidate
        return ml.out_of_fold_predictions(train, seed, folds, own, [model]).withColumn("setting", F.lit(text))

    # Boosting takes longest and starts first.
    candidates = sorted(ml.settings_to_try(settings, tried), key=lambda c: c[0] != "Boosted Trees")
    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(predicted, candidates))
    predictions = parts[0]
    for part in parts[1:]:
        predictions = predictions.unionByName(part)
    return ml.score_settings(written_once(predictions, "tuning-predictions"), settings)


def _stored_results(spark: SparkSession, base: str, area: str) -> DataFrame:
    """Party results of a freshly loaded warehouse, written once for the steps that follow."""
    output = fresh_folder(spark, "party-results")
    party_results(load_warehouse(spark, base, area)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def run_temporal_validation(spark: SparkSession, base: str, seed: int = 42, settings: ml.ModelSettings | None = None,
                            area: str = DEFAULT_AREA, output: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Entry point: fit each model on older presidential elections and predict the latest one.

    Returns (predictions, accuracy and weighted F1 per model, confusion matrices); with ``output`` all three are written
    there as ``predictions``, ``ranking`` and ``confusion``.
    """
    settings = settings or ml.ModelSettings()
    rows = tr.rows_of_all_years(_stored_results(spark, base, area))
    checkpoint_root(spark)
    rows = rows.coalesce(settings.partitions).checkpoint()
    year = rows.agg(F.max("election_year")).first()[0]
    train, test = (rows.filter(part).drop("election_year") for part in (F.col("election_year") < year, F.col("election_year") == year))
    ml.require_valid(train)
    classes = sorted(ml.class_sizes(train))
    with ThreadPoolExecutor(max_workers=len(ml.MODEL_NAMES)) as pool:
        parts = list(pool.map(lambda m: ml.fit_and_predict(m, train, test, classes, seed, settings), ml.MODEL_NAMES))
    predictions = parts[0]
    for part in parts[1:]:
        predictions = predictions.unionByName(part)
    predictions = predictions.withColumn("election_year", F.lit(year))
    ranking, confusion = ml.rank_models(ml.scores(predictions)), ml.confusion_matrix(predictions, classes)
    if output:
        for name, table in (("predictions", predictions), ("ranking", ranking), ("confusion", confusion)):
            table.write.mode("overwrite").parquet(f"{output}/{name}")
    return predictions, ranking, confusion


def temporal_validation(spark: SparkSession, base: str, settings: ml.ModelSettings | None = None) -> DataFrame:
    """Each row of the latest presidential election predicted by models that know only earlier elections."""
    predictions, _, _ = run_temporal_validation(spark, base, settings=settings)
    return predictions.select("model", "election_year", *ml.KEY, "label", "prediction", "probability")


def forecast_next_election(spark: SparkSession, base: str, seed: int = 42, folds: int = 5, settings: ml.ModelSettings | None = None,
                           area: str = DEFAULT_AREA) -> DataFrame:
    """Each party's probability of winning its district in the next presidential election, by the model that ranks first.

    The model is chosen by cross-validation and fitted on all training rows; the rows to forecast have no outcome yet. The
    party with the highest probability in a district (ties: the smallest label) is its forecast winner.
    """
    settings = settings or ml.ModelSettings()
    results = _stored_results(spark, base, area)
    plan = tr.plan_training(results)
    checkpoint_root(spark)
    train = tr.by_role(tr.training_rows(results, plan), plan.features).coalesce(settings.partitions).checkpoint()
    ml.require_valid(train)
    best = ml.rank_models(ml.scores(ml.out_of_fold_predictions(train, seed, folds, settings))).first().model
    coming = tr.rows_to_forecast(results, plan).withColumn(ml.TARGET, F.lit(None).cast("string"))
    forecast = ml.fit_and_predict(best, train, coming, sorted(ml.class_sizes(train)), seed, settings)
    place = F.row_number().over(Window.partitionBy("district_code").orderBy(F.desc("probability"), "party_label"))
    return forecast.select(*ml.KEY, "probability", (place == 1).alias("forecast_winner"))


def predict_winning_party(spark: SparkSession, base: str, seed: int = 42, folds: int = 5, output: str | None = None) -> DataFrame:
    """The party that each district of the country is expected to elect, judging by the previous presidential election.

    Writes ``predictions``, ``parties`` (precision, recall and support), ``scores`` (accuracy and weighted F1) and
    ``confusion`` to ``output`` or a new folder, and returns the predictions.
    """
    shares = written_once(wp.party_shares(national_district_results(spark, base)), "party-shares")
    output = output or fresh_folder(spark, "winning-party")
    wp.predict_winners(wp.winner_rows(shares), folds, seed).write.mode("overwrite").parquet(f"{output}/predictions")
    predictions = spark.read.parquet(f"{output}/predictions")
    judged = predictions.select(F.lit("Winning party").alias("model"), F.col("winner").alias("label"), "prediction")
    confusion = ml.confusion_matrix(judged, [r[0] for r in judged.select("label").distinct().orderBy("label").collect()])
    for name, table in (("parties", wp.party_scores(confusion)), ("scores", ml.scores(judged)), ("confusion", confusion)):
        table.write.mode("overwrite").parquet(f"{output}/{name}")
    return predictions
