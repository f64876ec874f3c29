"""Classification jobs: walk-forward evaluation, final models, attributions and run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators import classify as C
from macropanel.operators import explain as X
from macropanel.operators import summaries as S
from macropanel.plans.panel import Panel, panel


def folds(p: Panel) -> DataFrame:
    return p.keep("folds", lambda: C.fold_rows(p.complete))


def scaled(p: Panel) -> DataFrame:
    return C.standardize(folds(p))


def logistic_models(p: Panel) -> DataFrame:
    return p.keep("logistic_models", lambda: C.fit_logistic_folds(scaled(p)), reliable=True)


def boosted_models(p: Panel) -> DataFrame:
    return p.keep("boosted_models", lambda: C.fit_boosted_models(folds(p).filter(F.col("role") == "train")), reliable=True)


def final_models(p: Panel) -> DataFrame:
    return p.keep("final_models", lambda: C.fit_boosted_models(p.complete, F.lit(0)), reliable=True)


def evaluation(p: Panel) -> DataFrame:
    def build():
        f = folds(p)
        return C.walk_forward_evaluate(C.logistic_classifier(scaled(p), logistic_models(p)), C.boosted_classifier(f, boosted_models(p)))

    return p.keep("evaluation", build)


def metrics(p: Panel) -> DataFrame:
    return p.keep("fold_metrics", lambda: C.fold_metrics(evaluation(p)))


def cards(complete: DataFrame) -> DataFrame:
    """Reliability cards of the series in ``complete``; nothing is fitted for others."""
    folds = C.fold_rows(complete)
    boosted = C.boosted_classifier(folds, C.fit_boosted_models(folds.filter(F.col("role") == "train")))
    return C.reliability_card(C.fold_metrics(boosted.withColumn("model", F.lit("boosted_trees"))), complete)


def shap(p: Panel) -> DataFrame:
    return p.keep("shapley", lambda: X.shapley_values(p.complete, final_models(p), S.feature_medians(p.complete)), reliable=True)


def walk_forward_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Expanding-window train and test folds of each series' complete meeting rows."""
    return C.walk_forward_splits(folds(panel(spark, folder)))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Features scaled by each fold's training mean and deviation."""
    return scaled(panel(spark, folder)).drop("is_hike")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights per series and fold."""
    return C.class_weights(folds(panel(spark, folder)))


def logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the class-balanced logistic model."""
    p = panel(spark, folder)
    return C.logistic_classifier(scaled(p), logistic_models(p)).drop("actual")


def boosted_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the boosted tree model."""
    p = panel(spark, folder)
    return C.boosted_classifier(folds(p), boosted_models(p)).drop("actual")


def walk_forward_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of both models with the actual outcome."""
    return evaluation(panel(spark, folder))


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per series, model and fold."""
    return metrics(panel(spark, folder))


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fold metrics per series and model."""
    return C.cv_summary(metrics(panel(spark, folder)))


def reliability_card(spark: SparkSession, folder: str) -> DataFrame:
    """Model card of the served classifier per series."""
    p = panel(spark, folder)
    return C.reliability_card(metrics(p), p.complete)


def overfit_check(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample against held-out performance of the final tree model."""
    p = panel(spark, folder)
    return C.overfit_check(p.complete, final_models(p), metrics(p))


def shapley_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-meeting attributions of the final model."""
    return shap(panel(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked mean absolute attribution per feature and series."""
    return X.feature_importance(shap(panel(spark, folder)))


def dominant_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Leading feature group of each meeting's attribution."""
    return X.dominant_driver(shap(panel(spark, folder)))


def explain_decision(spark: SparkSession, folder: str, chosen: DataFrame | None = None) -> DataFrame:
    """Waterfall rows for chosen meetings; by default every series' latest hike or cut."""
    p = panel(spark, folder)
    if chosen is None:
        moves = p.events.filter(F.col("decision") != "hold")
        chosen = moves.groupBy("series_id").agg(F.max("date").alias("date"))
    return X.explain_decision(shap(p), p.complete, chosen)


def cv_run_log(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    """Run records of the evaluation, appended to the run log; returns this run's records."""
    p = panel(spark, folder)
    runs = C.cv_run_log(metrics(p))
    runs.withColumn("run_kind", F.lit("classifier_cv")).withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(
        log_dir or p.store_dir("cv_runs")
    )
    return runs


def classifier_study(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole classification job: evaluation, summary, final model, attributions, overfit check and run log."""
    p = panel(spark, folder)
    out = out_dir or p.output_dir("classifier_study")
    m = metrics(p)
    m.write.mode("errorifexists").parquet(f"{out}/fold_metrics")
    C.cv_summary(m).write.mode("errorifexists").parquet(f"{out}/cv_summary")
    shap(p).write.mode("errorifexists").parquet(f"{out}/shapley_values")
    C.overfit_check(p.complete, final_models(p), m).write.mode("errorifexists").parquet(f"{out}/overfit_check")
    cv_run_log(spark, folder)
    return spark.read.parquet(f"{out}/fold_metrics")
