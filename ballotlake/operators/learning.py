"""Classification on the training table: checks, splits, preprocessing, MLlib models, scores.

Row selection (folds, hold-out split) uses a seeded hash of each row's key
and exact ranks inside each class, so it is reproducible for the same seed
and input whatever the partitioning. Preprocessing statistics are
aggregations over the training part only and are refitted for every fold.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlake.operators.common import rank_within, seeded_hash
from ballotlake.session import checkpoint_root

KEY = ["district_code", "party_label"]
TARGET = "winning_party"
UNKNOWN = "Unknown"
MODEL_NAMES = ["Logistic Regression", "Random Forest", "Boosted Trees"]


def labelled(train: DataFrame, target: str = TARGET) -> DataFrame:
    """The target as text with null mapped to ``Unknown``."""
    return train.withColumn(target, F.coalesce(F.col(target).cast("string"), F.lit(UNKNOWN)))


def class_sizes(train: DataFrame, target: str = TARGET) -> dict[str, int]:
    """Rows per class: one row per class comes back, as every model keeps an entry per class too."""
    return {r[0]: int(r[1]) for r in labelled(train, target).groupBy(target).count().collect()}


def class_counts(train: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows and share of all rows per class."""
    counts = labelled(train, target).groupBy(target).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    # One row per class, so the whole-table window stays tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def validate_training_set(train: DataFrame, target: str = TARGET, max_folds: int = 5) -> DataFrame:
    """One row: row and label counts, classes, smallest class, allowed folds, ok and the reason."""
    per_class = train.groupBy(target).agg(F.count(F.lit(1)).alias("_n"))
    labelled_class = F.col(target).isNotNull()
    one = per_class.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(labelled_class, F.col("_n"))), F.lit(0)).cast("long").alias("labelled"),
        F.count_if(labelled_class).cast("long").alias("classes"),
        F.coalesce(F.min(F.when(labelled_class, F.col("_n"))), F.lit(0)).cast("long").alias("smallest_class"),
    )
    reason = (
        F.when(F.col("rows") == 0, "empty")
        .when(F.col("labelled") == 0, "no_target")
        .when(F.col("classes") < 2, "one_class")
        .when(F.col("smallest_class") < 2, "small_class")
    )
    return one.select(
        "rows",
        "labelled",
        "classes",
        "smallest_class",
        F.least(F.lit(max_folds).cast("long"), F.col("smallest_class")).alias("folds"),
        reason.isNull().alias("ok"),
        reason.alias("reason"),
    )


def require_valid(train: DataFrame, target: str = TARGET) -> None:
    """Stop with the reason when the training set cannot be used for classification."""
    row = validate_training_set(train, target).collect()[0]
    if not row["ok"]:
        raise ValueError(f"training set rejected: {row['reason']}")


def fold_count(sizes: dict[str, int], max_folds: int = 5) -> int:
    """k = min(max_folds, smallest class); a class under two rows is an error."""
    if len(sizes) < 2:
        raise ValueError("need at least two classes")
    smallest = min(sizes.values())
    if smallest < 2:
        raise ValueError("a class has fewer than two rows")
    return min(max_folds, smallest)


def ranked_in_class(train: DataFrame, seed: int, target: str = TARGET) -> DataFrame:
    """Rows with their exact rank inside their class, in a seeded pseudo-random order."""
    hashed = labelled(train, target).withColumn("_h", seeded_hash(seed, KEY))
    return rank_within(hashed, [target], "_h", KEY, rank_col="_rank")


def stratified_folds(train: DataFrame, seed: int = 42, max_folds: int = 5, target: str = TARGET) -> DataFrame:
    """A fold in 0..k-1 for every row; rows of a class are dealt round-robin in hash order,
    so fold sizes inside a class differ by at most one."""
    k = fold_count(class_sizes(train, target), max_folds)
    ranked = ranked_in_class(train, seed, target)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def split_quotas(sizes: dict[str, int], test_size: str | float) -> dict[str, int]:
    """Test rows per class: n_test = ceil(test_size x n) split by largest remainders
    (ties to the smallest class label), so every class gets floor or floor + 1."""
    n = sum(sizes.values())
    frac = Decimal(str(test_size))
    n_test = int((frac * n).to_integral_value(rounding="ROUND_CEILING"))
    exact = {c: Decimal(n_test * s) / Decimal(n) for c, s in sizes.items()}
    quotas = {c: int(v.to_integral_value(rounding="ROUND_FLOOR")) for c, v in exact.items()}
    left = n_test - sum(quotas.values())
    order = sorted(sizes, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(train: DataFrame, test_size: str | float = "0.25", seed: int = 42, target: str = TARGET) -> DataFrame:
    """A 'train' or 'test' part for every row, class proportions kept."""
    quotas = split_quotas(class_sizes(train, target), test_size)
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = ranked_in_class(train, seed, target)
    part = F.when(F.col("_rank") <= quota[F.col(target)], "test").otherwise("train")
    return ranked.withColumn("part", part).drop("_h", "_rank")


def numeric_features(train: DataFrame, target: str = TARGET) -> list[str]:
    """Numeric input columns: every numeric column except the target, district code included."""
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)
    return [f.name for f in train.schema.fields if f.name != target and isinstance(f.dataType, numeric)]


@dataclass(frozen=True)
class Preprocessing:
    """Fitted scaling (mean, population deviation; 0 counts as 1) and party categories."""

    numeric: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    categories: tuple[str, ...]

    def scaled(self) -> list[Column]:
        return [
            ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c)
            for c, m, s in zip(self.numeric, self.means, self.scales)
        ]

    def indicators(self, column: str = "party_label") -> list[Column]:
        return [(F.col(column) == F.lit(v)).cast("double").alias(f"party={v}") for v in self.categories]

    def feature_names(self) -> list[str]:
        return [*self.numeric, *[f"party={v}" for v in self.categories]]

    def vector(self, column: str = "party_label") -> Column:
        parts = [*self.scaled(), *[F.coalesce(c, F.lit(0.0)) for c in self.indicators(column)]]
        return array_to_vector(F.array(*parts))


def fit_preprocessing(train: DataFrame, numeric: list[str], category: str = "party_label") -> Preprocessing:
    """Means and population deviations of the numeric columns and the categories seen, in one pass.

    Only the statistics (two numbers per column) and the category labels come
    back to the Spark driver.
    """
    aggs = []
    for c in numeric:
        aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
    aggs.append(F.sort_array(F.collect_set(category)))
    row = train.agg(*aggs).collect()[0]
    means, scales = [], []
    for i in range(len(numeric)):
        m, s = row[2 * i], row[2 * i + 1]
        means.append(float(m or 0.0))
        scales.append(float(s) if s else 1.0)
    cats = tuple(v for v in row[-1] if v is not None)
    return Preprocessing(tuple(numeric), tuple(means), tuple(scales), cats)


def standardize_features(train: DataFrame, target: str = TARGET) -> DataFrame:
    """Every numeric value standardised with its column's mean and population deviation, long shape."""
    prep = fit_preprocessing(train, numeric_features(train, target))
    entries = [F.struct(F.lit(c).alias("feature"), e.alias("value")) for c, e in zip(prep.numeric, prep.scaled())]
    return train.select(*KEY, F.inline(F.array(*entries)))


def balanced_class_weights(train: DataFrame, target: str = TARGET) -> DataFrame:
    """Each row's balanced weight n / (K x size of its class)."""
    sizes = class_sizes(train, target)
    n, k = sum(sizes.values()), len(sizes)
    weights = F.create_map(*[x for c, s in sizes.items() for x in (F.lit(c), F.lit(n / (k * s)))])
    return labelled(train, target).select(*KEY, target, weights[F.col(target)].alias("weight"))


def majority_baseline_scores(train: DataFrame, target: str = TARGET) -> DataFrame:
    """Accuracy and weighted F1 of predicting the most frequent class for every row."""
    counts = labelled(train, target).groupBy(target).agg(F.count(F.lit(1)).alias("_m"))
    top = counts.agg(
        F.min_by(target, F.struct((-F.col("_m")).alias("m"), F.col(target).alias("c"))).alias("majority_label"),
        F.max("_m").cast("double").alias("_m"),
        F.sum("_m").cast("double").alias("_n"),
    )
    return top.select(
        "majority_label",
        (F.col("_m") / F.col("_n")).alias("accuracy"),
        ((F.col("_m") / F.col("_n")) * (2 * F.col("_m")) / (F.col("_n") + F.col("_m"))).alias("f1_weighted"),
    )


@dataclass(frozen=True)
class ModelSettings:
    """Model sizes; the defaults are the full-size models.

    ``max_bins`` is the number of split points that the tree models try per
    feature. ``partitions`` is the number of parts in which the training rows
    are fitted: tree models run several jobs per round over each part, so the
    default suits tables with one row per district and party; raise it for
    tables that do not fit one task. Tree samples depend on it.
    """

    lr_max_iter: int = 2000
    lr_penalty: float = 1.0
    rf_trees: int = 400
    rf_max_depth: int = 30
    gbt_rounds: int = 350
    gbt_step: float = 0.05
    gbt_depth: int = 6
    gbt_subsample: float = 0.9
    gbt_feature_fraction: str = "0.9"
    max_bins: int = 256
    partitions: int = 1
    parallelism: int = 16


def make_estimator(name: str, n_train: int, n_classes: int, seed: int, settings: ModelSettings):
    """The MLlib estimator for a model name, reading 'features', 'label' and 'weight'."""
    from pyspark.ml.classification import (
        GBTClassifier,
        LogisticRegression,
        OneVsRest,
        RandomForestClassifier,
    )

    if name == "Logistic Regression":
        # Summed loss + penalty/2 |w|^2: MLlib's mean loss needs a regParam of penalty/n.
        return LogisticRegression(
            maxIter=settings.lr_max_iter,
            regParam=settings.lr_penalty / max(n_train, 1),
            elasticNetParam=0.0,
            standardization=False,
            tol=1e-10,
        )
    if name == "Random Forest":
        return RandomForestClassifier(
            numTrees=settings.rf_trees,
            maxDepth=settings.rf_max_depth,
            featureSubsetStrategy="sqrt",
            maxBins=settings.max_bins,
            weightCol="weight",
            seed=seed,
        )
    if name == "Boosted Trees":
        gbt = GBTClassifier(
            maxIter=settings.gbt_rounds,
            stepSize=settings.gbt_step,
            maxDepth=settings.gbt_depth,
            subsamplingRate=settings.gbt_subsample,
            featureSubsetStrategy=settings.gbt_feature_fraction,
            maxBins=settings.max_bins,
            seed=seed,
        )
        return gbt if n_classes <= 2 else OneVsRest(classifier=gbt)
    raise ValueError(f"unknown model {name!r}")


#: Names of the settings that a search varies, per model.
TUNED = {
    "Logistic Regression": {"penalty": "lr_penalty"},
    "Random Forest": {"trees": "rf_trees", "depth": "rf_max_depth"},
    "Boosted Trees": {"rounds": "gbt_rounds", "rate": "gbt_step", "depth": "gbt_depth"},
}
#: Values tried besides the given settings, in the order of these names.
TRIED = {
    "Logistic Regression": [(0.1,), (10.0,), (100.0,)],
    "Random Forest": [(100, 5), (100, 10), (200, 30)],
    "Boosted Trees": [(50, 0.1, 3), (50, 0.3, 4), (100, 0.1, 6)],
}


def settings_to_try(base: ModelSettings, tried: dict[str, list[tuple]] | None = None) -> list[tuple[str, str, ModelSettings]]:
    """(model, text of the varied settings, settings); each model's first entry is ``base``, and none is repeated."""
    found = {}
    for model, fields in TUNED.items():
        for values in [tuple(getattr(base, f) for f in fields.values()), *(tried or TRIED)[model]]:
            text = ", ".join(f"{name}={value:g}" for name, value in zip(fields, values, strict=True))
            found.setdefault((model, text), replace(base, **dict(zip(fields.values(), values, strict=True))))
    return [(*key, settings) for key, settings in found.items()]


def _design(df: DataFrame, prep: Preprocessing, classes: list[str], weights: dict[str, float], target: str) -> DataFrame:
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    weight = F.create_map(*[x for c, w in weights.items() for x in (F.lit(c), F.lit(w))])
    return df.select(
        *KEY,
        target,
        prep.vector().alias("features"),
        index[F.col(target)].alias("label"),
        F.coalesce(weight[F.col(target)], F.lit(1.0)).alias("weight"),
    )


def fit_and_predict(name: str, train: DataFrame, test: DataFrame, classes: list[str], seed: int,
                    settings: ModelSettings, target: str = TARGET) -> DataFrame:
    """Fit preprocessing and one model on ``train`` and predict ``test`` rows.

    Returns key, label text, predicted class text and the probability of the
    last class in label order ('Won' for Lost/Won).
    """
    sizes = {r[0]: int(r[1]) for r in train.groupBy(target).count().collect()}
    n = sum(sizes.values())
    weights = {c: n / (len(sizes) * s) for c, s in sizes.items()}
    prep = fit_preprocessing(train, numeric_features(train, target))
    design_train = _design(train, prep, classes, weights, target).coalesce(settings.partitions).cache()
    model = make_estimator(name, n, len(classes), seed, settings).fit(design_train)
    design_train.unpersist()
    predicted = model.transform(_design(test, prep, classes, weights, target))
    names = F.array(*[F.lit(c) for c in classes])
    prob = (
        vector_to_array(F.col("probability"))[len(classes) - 1]
        if "probability" in predicted.columns
        else F.lit(None).cast("double")
    )
    return predicted.select(
        F.lit(name).alias("model"),
        *KEY,
        F.col(target).alias("label"),
        names[F.col("prediction").cast("int")].alias("prediction"),
        prob.alias("probability"),
    )


def out_of_fold_predictions(train: DataFrame, seed: int = 42, max_folds: int = 5, settings: ModelSettings | None = None,
                            models: list[str] | None = None, target: str = TARGET) -> DataFrame:
    """Every row predicted by each model fitted without that row's fold.

    The (model, fold) fits are independent Spark jobs and run concurrently
    from a thread pool, the way MLlib's own tuning runs parallel fits.
    """
    settings = settings or ModelSettings()
    models = models or MODEL_NAMES
    sizes = class_sizes(train, target)
    checkpoint_root(train.sparkSession)
    folded = stratified_folds(train, seed, max_folds, target).coalesce(settings.partitions).checkpoint()
    classes = sorted(sizes)
    k = int(folded.agg(F.max("fold")).collect()[0][0]) + 1
    # Boosting runs the most jobs per fit, so its fits are started first.
    tasks = [(m, f) for m in sorted(models, key=lambda m: m != "Boosted Trees") for f in range(k)]

    def run(task):
        m, f = task
        part_train = folded.filter(F.col("fold") != f).drop("fold")
        part_test = folded.filter(F.col("fold") == f).drop("fold")
        pred = fit_and_predict(m, part_train, part_test, classes, seed, settings, target)
        return pred.withColumn("fold", F.lit(f).cast("int"))

    with ThreadPoolExecutor(max_workers=max(1, settings.parallelism)) as pool:
        parts = list(pool.map(run, tasks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", *KEY, "fold", "label", "prediction", "probability")


def holdout_predictions(train: DataFrame, test_size: str | float = "0.25", seed: int = 42,
                        settings: ModelSettings | None = None, models: list[str] | None = None,
                        target: str = TARGET) -> DataFrame:
    """Each model fitted on the 'train' part of a stratified split, predicting the 'test' part."""
    settings = settings or ModelSettings()
    models = models or MODEL_NAMES
    sizes = class_sizes(train, target)
    checkpoint_root(train.sparkSession)
    split = stratified_split(train, test_size, seed, target).coalesce(settings.partitions).checkpoint()
    classes = sorted(sizes)
    part_train = split.filter(F.col("part") == "train").drop("part")
    part_test = split.filter(F.col("part") == "test").drop("part")
    with ThreadPoolExecutor(max_workers=max(1, settings.parallelism)) as pool:
        parts = list(pool.map(lambda m: fit_and_predict(m, part_train, part_test, classes, seed, settings, target), models))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", *KEY, "label", "prediction")


def confusion_matrix(predictions: DataFrame, classes: list[str]) -> DataFrame:
    """True x predicted counts per model over all class pairs, empty cells as 0.

    The grid is built by exploding the class list on each distinct model (no
    cross join); counts come from one grouped aggregation.
    """
    labels = F.array(*[F.lit(c) for c in classes])
    grid = (
        predictions.select("model").distinct()
        .withColumn("true_label", F.explode(labels))
        .withColumn("predicted_label", F.explode(labels))
    )
    counts = predictions.groupBy("model", F.col("label").alias("true_label"), F.col("prediction").alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    return grid.join(counts, ["model", "true_label", "predicted_label"], "left").select(
        "model", "true_label", "predicted_label", F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("count")
    )


def scores(predictions: DataFrame) -> DataFrame:
    """Accuracy and support-weighted F1 per model over pooled predictions."""
    per_class_true = predictions.groupBy("model", F.col("label").alias("c")).agg(F.count(F.lit(1)).alias("support"))
    per_class_pred = predictions.groupBy("model", F.col("prediction").alias("c")).agg(F.count(F.lit(1)).alias("predicted"))
    tp = predictions.filter(F.col("label") == F.col("prediction")).groupBy("model", F.col("label").alias("c")).agg(
        F.count(F.lit(1)).alias("tp")
    )
    stats = per_class_true.join(per_class_pred, ["model", "c"], "full").join(tp, ["model", "c"], "left").fillna(
        0, subset=["support", "predicted", "tp"]
    )
    f1 = F.when(F.col("support") + F.col("predicted") > 0, 2 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(0.0)
    return stats.groupBy("model").agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(f1 * F.col("support")) / F.sum("support")).alias("f1_weighted"),
    )


def score_settings(predictions: DataFrame, base: ModelSettings) -> DataFrame:
    """Scores per model and ``setting``; ``best`` has the highest weighted F1, then accuracy, then the smallest text."""
    defaults = {}
    for model, text, _ in settings_to_try(base):
        defaults.setdefault(model, text)
    own = F.create_map(*[F.lit(x) for pair in defaults.items() for x in pair])
    table = scores(predictions.withColumn("model", F.struct("model", "setting"))).select("model.*", "accuracy", "f1_weighted")
    place = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("f1_weighted"), F.desc("accuracy"), "setting"))
    return table.select("model", "setting", (F.col("setting") == own[F.col("model")]).alias("is_default"), "accuracy", "f1_weighted", (place == 1).alias("best"))


def rank_models(score_table: DataFrame) -> DataFrame:
    """Models ordered by weighted F1, then accuracy, both descending (then name)."""
    return score_table.orderBy(F.col("f1_weighted").desc(), F.col("accuracy").desc(), F.col("model"))


def logistic_coefficients(train: DataFrame, target: str = TARGET, positive: str = "Won",
                          max_iter: int = 2000) -> DataFrame:
    """Coefficients of the L2-penalised (C = 1) logistic regression of ``positive`` on all rows.

    Inputs are the standardised numeric columns and one indicator per party
    label; the intercept is not penalised.
    """
    from pyspark.ml.classification import LogisticRegression

    prep = fit_preprocessing(train, numeric_features(train, target))
    design = train.select(
        prep.vector().alias("features"), (F.col(target) == F.lit(positive)).cast("double").alias("label")
    ).cache()
    n = design.count()
    model = LogisticRegression(
        maxIter=max_iter, regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
        tol=1e-12, family="binomial",
    ).fit(design)
    coefs = model.coefficients.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(prep.feature_names(), coefs)] + [("intercept", float(model.intercept))]
    design.unpersist()
    return train.sparkSession.createDataFrame(rows, "term string, coefficient double")
