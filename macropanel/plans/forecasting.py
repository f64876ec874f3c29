"""Forecasting jobs: fit, predict, serve, backtest, calibration and run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators import forecast as FC
from macropanel.plans.panel import Panel, panel

SERVE_HORIZON = 24


def data(p: Panel) -> DataFrame:
    return p.keep("forecast_data", lambda: FC.fit_data(p.monthly))


def params(p: Panel) -> DataFrame:
    return p.keep("forecast_params", lambda: FC.forecast_fit(data(p)), reliable=True)


def predictions(p: Panel, horizon: int = 6) -> DataFrame:
    return p.keep(f"forecast_{horizon}", lambda: FC.forecast_predict(data(p), params(p), horizon), reliable=True)


def ahead(p: Panel, horizon: int) -> DataFrame:
    return p.keep(f"ahead_{horizon}", lambda: FC.forecast_predict(data(p), params(p), horizon, history=False), reliable=True)


def backtest(p: Panel) -> DataFrame:
    return p.keep("backtest", lambda: FC.forecast_backtest(data(p), params(p)), reliable=True)


def metrics(p: Panel) -> DataFrame:
    return p.keep("horizon_metrics", lambda: FC.horizon_metrics(backtest(p)))


def calibration(p: Panel) -> DataFrame:
    return FC.calibration_check(metrics(p))


def forecast_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Forecaster parameters per series."""
    return params(panel(spark, folder))


def forecast_predict(spark: SparkSession, folder: str, horizon: int = 6) -> DataFrame:
    """History and the next ``horizon`` months with a 90% interval, per series."""
    return predictions(panel(spark, folder), horizon).drop("step")


def forecast_tail(spark: SparkSession, folder: str, months: int = 6) -> DataFrame:
    """The next ``months`` (1 to 24) forecast months per series, rounded, with ISO dates."""
    if isinstance(months, bool) or not isinstance(months, int) or not 1 <= months <= SERVE_HORIZON:
        raise ValueError(f"months must be an integer in 1..{SERVE_HORIZON}, got {months!r}")
    return FC.forecast_tail(ahead(panel(spark, folder), months), months, SERVE_HORIZON)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin backtest rows per series and cutoff."""
    return backtest(panel(spark, folder))


def horizon_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error and coverage by horizon per series."""
    return metrics(panel(spark, folder))


def calibration_check(spark: SparkSession, folder: str) -> DataFrame:
    """Long-horizon error and coverage per series."""
    return calibration(panel(spark, folder))


def forecast_run_log(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    """Forecast run records, appended to the run log; returns this run's records."""
    p = panel(spark, folder)
    runs = FC.forecast_run_log(predictions(p, 6), calibration(p))
    runs.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(log_dir or p.store_dir("forecast_runs"))
    return runs


def forecast_study(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole forecasting job; returns the six future months per series with the calibration flag."""
    p = panel(spark, folder)
    out = out_dir or p.output_dir("forecast_study")
    params(p).write.mode("errorifexists").parquet(f"{out}/model")
    pred = predictions(p, 6)
    pred.write.mode("errorifexists").parquet(f"{out}/forecast")
    metrics(p).write.mode("errorifexists").parquet(f"{out}/horizon_metrics")
    cal = calibration(p)
    cal.write.mode("errorifexists").parquet(f"{out}/calibration")
    forecast_run_log(spark, folder)
    saved = spark.read.parquet(f"{out}/forecast").filter(F.col("is_future"))
    flags = spark.read.parquet(f"{out}/calibration").select("series_id", "overconfident")
    return saved.join(flags, "series_id", "left").select(
        "series_id", "ds", *[F.bround(c, 2).alias(c) for c in ["yhat", "yhat_lower", "yhat_upper"]], "overconfident"
    )
