"""Walk-forward evaluation of two hike classifiers per series.

Splitting, scaling, class weights and all metrics are native aggregations and windows over the meeting
rows of a series. Each model fit is a small numerical problem on one series and fold (tens of rows),
so fits run as grouped pandas tasks spread over the cluster (many groups per Arrow batch); fitted models come back as
parameter rows, and scoring is again a native expression over those parameters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.grouping import map_groups, map_many_groups
from pyspark.sql import types as T

from macropanel.numeric.boosting import fit_boosted_many
from macropanel.numeric.logistic import balanced_weights, fit_logistic
from macropanel.sources.tables import FEATURES

N_SPLITS = 5

# Settings of the two models, as recorded with each evaluation run.
BOOSTED_PARAMS = {"n_estimators": "50", "max_depth": "3", "learning_rate": "0.1", "random_state": "42"}
LOGISTIC_PARAMS = {"class_weight": "balanced", "max_iter": "1000"}
MODEL_NAMES = {"logistic_regression": LOGISTIC_PARAMS, "boosted_trees": BOOSTED_PARAMS}

TREE = T.StructType(
    [
        T.StructField("feature", T.ArrayType(T.IntegerType())),
        T.StructField("threshold", T.ArrayType(T.DoubleType())),
        T.StructField("leaf", T.ArrayType(T.DoubleType())),
    ]
)


def feature_vector(prefix: str = "") -> Column:
    return F.array(*[F.col(f"{prefix}{c}") for c in FEATURES])


def fold_rows(complete: DataFrame, n_splits: int = N_SPLITS) -> DataFrame:
    """Complete rows with their expanding-window fold and role (train or test), features kept.

    Rows are numbered 0..n-1 per series in (date, path, row_no) order; ``t = n // (n_splits + 1)``;
    fold ``f`` trains on rows before ``n - (n_splits + 1 - f) * t`` and tests on the next ``t``.
    """
    order = Window.partitionBy("series_id").orderBy("date", "path", "row_no")
    numbered = complete.select(
        "series_id", "path", "row_no", "date", "is_hike", "decision", *FEATURES,
        (F.row_number().over(order) - 1).alias("_i"),
        F.count(F.lit(1)).over(Window.partitionBy("series_id")).alias("_n"),
    )
    t = F.floor(F.col("_n") / (n_splits + 1))
    fold = F.col("fold")
    train_end = F.col("_n") - (F.lit(n_splits + 1) - fold) * t
    test_end = F.col("_n") - (F.lit(n_splits) - fold) * t
    role = F.when(F.col("_i") < train_end, "train").when(F.col("_i") < test_end, "test")
    out = numbered.filter(t > 0).select("*", F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("fold"))
    return out.withColumn("role", role).filter(F.col("role").isNotNull()).drop("_i", "_n")


def walk_forward_splits(folds: DataFrame) -> DataFrame:
    return folds.select("series_id", "path", "row_no", "fold", "role")


def standardize(folds: DataFrame) -> DataFrame:
    """Z-scores with the training rows' mean and population deviation per series and fold (0 becomes 1)."""
    train = folds.filter(F.col("role") == "train")
    stats = train.groupBy("series_id", "fold").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"_s_{c}") for c in FEATURES]
    )
    joined = folds.join(stats, ["series_id", "fold"])
    z = [
        ((F.col(c) - F.col(f"_m_{c}")) / F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}"))).alias(f"z_{c}")
        for c in FEATURES
    ]
    return joined.select("series_id", "path", "row_no", "fold", "role", "is_hike", *z)


def class_weights(folds: DataFrame) -> DataFrame:
    """Balanced class weights ``n / (2 * n_class)`` per series, fold and class present in training."""
    counts = folds.filter(F.col("role") == "train").groupBy("series_id", "fold", "is_hike").agg(F.count(F.lit(1)).alias("n_class"))
    n = F.sum("n_class").over(Window.partitionBy("series_id", "fold"))
    return counts.select("series_id", "fold", "is_hike", "n_class", (n / (F.lit(2.0) * F.col("n_class"))).alias("weight"))


LOGISTIC_SCHEMA = "series_id long, fold int, constant double, intercept double, coef array<double>"


# Missing doubles are NaN so every result frame keeps float columns; Arrow turns NaN into null.
def _fit_logistic_group(pdf: pd.DataFrame) -> pd.DataFrame:
    y = pdf["is_hike"].to_numpy(dtype=float)
    key = {"series_id": int(pdf["series_id"].iloc[0]), "fold": int(pdf["fold"].iloc[0])}
    if y.min() == y.max():
        return pd.DataFrame([{**key, "constant": float(y[0]), "intercept": np.nan, "coef": None}])
    X = pdf[[f"z_{c}" for c in FEATURES]].to_numpy(dtype=float)
    b0, w = fit_logistic(X, y, balanced_weights(y))
    return pd.DataFrame([{**key, "constant": np.nan, "intercept": b0, "coef": w.tolist()}])


def fit_logistic_folds(scaled: DataFrame) -> DataFrame:
    """One logistic model per series and fold, fitted on the scaled training rows."""
    train = scaled.filter(F.col("role") == "train").select("series_id", "fold", "is_hike", *[f"z_{c}" for c in FEATURES])
    return map_groups(train, ["series_id", "fold"], _fit_logistic_group, LOGISTIC_SCHEMA)


def _predictions(test: DataFrame, probability: Column) -> DataFrame:
    scored = test.select("series_id", "path", "row_no", "fold", F.col("is_hike").alias("actual"), probability.alias("probability"))
    return scored.withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))


def logistic_classifier(scaled: DataFrame, models: DataFrame) -> DataFrame:
    """Hike probability of each test row from its fold's logistic model; predicted 1 at 0.5 or more."""
    test = scaled.filter(F.col("role") == "test").join(models, ["series_id", "fold"])
    z = F.array(*[F.col(f"z_{c}") for c in FEATURES])
    margin = F.col("intercept") + F.aggregate(F.zip_with("coef", z, lambda w, x: w * x), F.lit(0.0), lambda a, v: a + v)
    prob = F.coalesce(F.col("constant"), F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))
    return _predictions(test, prob)


BOOSTED_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("constant", T.DoubleType()),
        T.StructField("base", T.DoubleType()),
        T.StructField("trees", T.ArrayType(TREE)),
    ]
)


def _fit_boosted_groups(groups: list[pd.DataFrame]) -> pd.DataFrame:
    out, fits = [], []
    for pdf in groups:
        y = pdf["is_hike"].to_numpy(dtype=float)
        row = {"series_id": int(pdf["series_id"].iloc[0]), "fold": int(pdf["fold"].iloc[0]), "constant": float(y[0]), "base": np.nan, "trees": None}
        out.append(row)
        if y.min() != y.max():
            fits.append((row, pdf[FEATURES].to_numpy(dtype=float), y))
    for (row, _, _), (base, trees) in zip(fits, fit_boosted_many([(X, y) for _, X, y in fits]), strict=True):
        packed = [{"feature": f.tolist(), "threshold": t.tolist(), "leaf": v.tolist()} for f, t, v in trees]
        row.update(constant=np.nan, base=base, trees=packed)
    return pd.DataFrame(out)


def fit_boosted_models(rows: DataFrame, fold_col: Column | None = None) -> DataFrame:
    """One boosted model per series and fold (``fold`` 0 for a model fitted on all rows)."""
    rows = rows.withColumn("fold", fold_col if fold_col is not None else F.col("fold"))
    return map_many_groups(rows.select("series_id", "fold", "is_hike", *FEATURES), ["series_id", "fold"], _fit_boosted_groups, BOOSTED_SCHEMA)


def tree_margin(trees: Column, x: Column, depth: int = 3) -> Column:
    """Sum of leaf values reached by feature vector ``x`` in every tree (no start margin).

    Each tree is walked with a small loop (one comparison per level), so the expression stays the same
    size whatever the depth and no comparison is evaluated twice.
    """
    n_internal = 2**depth - 1

    def leaf_value(tree: Column) -> Column:
        def step(node, _):
            feat = F.element_at(tree["feature"], node + 1)
            return node * 2 + 1 + (F.element_at(x, feat + 1) >= F.element_at(tree["threshold"], node + 1)).cast("int")

        node = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), step)
        return F.element_at(tree["leaf"], node - n_internal + 1)

    return F.aggregate(trees, F.lit(0.0), lambda acc, tree: acc + leaf_value(tree))


def boosted_probability(x: Column, model: str = "") -> Column:
    """Hike probability from a joined model row (``constant``, ``base``, ``trees``, after the prefix ``model``) and features ``x``."""
    margin = F.col(f"{model}base") + tree_margin(F.col(f"{model}trees"), x)
    return F.coalesce(F.col(f"{model}constant"), F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def boosted_classifier(folds: DataFrame, models: DataFrame) -> DataFrame:
    """Hike probability of each test row from its fold's boosted model; predicted 1 at 0.5 or more."""
    test = folds.filter(F.col("role") == "test").join(models, ["series_id", "fold"])
    return _predictions(test, boosted_probability(feature_vector()))


def walk_forward_evaluate(logistic: DataFrame, boosted: DataFrame) -> DataFrame:
    """Held-out predictions of both models with the actual outcome."""
    both = logistic.withColumn("model", F.lit("logistic_regression")).unionByName(boosted.withColumn("model", F.lit("boosted_trees")))
    return both.select("series_id", "model", "fold", "path", "row_no", "actual", "probability", "predicted")


def fold_metrics(predictions: DataFrame) -> DataFrame:
    """Test size, positives, accuracy, precision, recall and F1 per series, model and fold (0 on a zero denominator)."""
    a, p = F.col("actual") == 1, F.col("predicted") == 1
    counts = predictions.groupBy("series_id", "model", "fold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(a).alias("actual_hikes"),
        F.count_if(p).alias("predicted_hikes"),
        F.count_if(a & p).alias("_tp"),
        F.count_if(F.col("actual") == F.col("predicted")).alias("_ok"),
    )
    precision = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("predicted_hikes")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("actual_hikes")), F.lit(0.0))
    out = counts.select("*", (F.col("_ok") / F.col("n_test")).alias("accuracy"), precision.alias("precision"), recall.alias("recall"))
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1).drop("_tp", "_ok")


METRICS = ["accuracy", "precision", "recall", "f1"]


def cv_summary(metrics: DataFrame, decimals: int = 3) -> DataFrame:
    """Unweighted fold means per series and model; flags a tree model that never finds a hike."""
    means = metrics.groupBy("series_id", "model").agg(F.count(F.lit(1)).alias("n_folds"), *[F.avg(m).alias(m) for m in METRICS])
    flag = (F.col("model") == "boosted_trees") & (F.col("f1") == 0)
    return means.select("series_id", "model", "n_folds", *[F.bround(m, decimals).alias(m) for m in METRICS], flag.alias("zero_f1_flag"))


def reliability_card(metrics: DataFrame, complete: DataFrame) -> DataFrame:
    """Model card of the served tree model per series: mean fold metrics, example counts and a note."""
    means = metrics.filter(F.col("model") == "boosted_trees").groupBy("series_id").agg(
        *[F.avg(m).alias(f"mean_{m}") for m in METRICS]
    )
    counts = complete.groupBy("series_id").agg(
        F.count_if(F.col("is_hike") == 1).alias("n_positive_examples"), F.count(F.lit(1)).alias("n_total_examples")
    )
    note = F.when(F.col("mean_f1") == 0, "unreliable").otherwise("usable with caution")
    return means.join(counts, "series_id", "left").select(
        "series_id", *[f"mean_{m}" for m in METRICS], "n_positive_examples", "n_total_examples", note.alias("reliability_note")
    )


def in_sample_accuracy(complete: DataFrame, final_models: DataFrame) -> DataFrame:
    scored = complete.join(final_models.drop("fold"), "series_id").select(
        "series_id", "is_hike", (boosted_probability(feature_vector()) >= 0.5).cast("int").alias("predicted")
    )
    return scored.groupBy("series_id").agg(F.avg((F.col("predicted") == F.col("is_hike")).cast("double")).alias("in_sample_accuracy"))


def overfit_check(complete: DataFrame, final_models: DataFrame, metrics: DataFrame) -> DataFrame:
    """Flags series whose final model fits its rows almost perfectly but fails on held-out folds."""
    cv = metrics.filter(F.col("model") == "boosted_trees").groupBy("series_id").agg(F.avg("f1").alias("cv_f1"))
    acc = in_sample_accuracy(complete, final_models)
    out = cv.join(acc, "series_id", "left")
    return out.select("series_id", "in_sample_accuracy", "cv_f1", ((F.col("in_sample_accuracy") > 0.95) & (F.col("cv_f1") < 0.2)).alias("overfit"))


def cv_run_log(metrics: DataFrame) -> DataFrame:
    """Tracking rows: one parent run per series and model (fold null) and one child run per fold."""
    params = F.when(F.col("model") == "boosted_trees", F.create_map(*[F.lit(x) for kv in BOOSTED_PARAMS.items() for x in kv])).otherwise(
        F.create_map(*[F.lit(x) for kv in LOGISTIC_PARAMS.items() for x in kv])
    )
    child = metrics.select(
        "series_id", "model", "fold",
        F.create_map(*[x for m in METRICS for x in (F.lit(m), F.col(m))], F.lit("n_test"), F.col("n_test").cast("double")).alias("metrics"),
    )
    parent = metrics.groupBy("series_id", "model").agg(*[F.avg(m).alias(m) for m in METRICS]).select(
        "series_id", "model", F.lit(None).cast("int").alias("fold"), F.create_map(*[x for m in METRICS for x in (F.lit(m), F.col(m))]).alias("metrics")
    )
    both = parent.unionByName(child)
    return both.select("series_id", "model", "fold", params.alias("params"), "metrics")
