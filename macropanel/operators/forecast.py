"""Forecasting core inflation per series: fit, predict, backtest and calibration.

Fits and interval simulations are per-series numerical work and run as grouped tasks; point forecasts
are computed natively from the stored parameter rows, so serving a forecast needs no Python at all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.grouping import map_groups

from macropanel.numeric import additive as A
from macropanel.session import spread_evenly

MIN_FIT_ROWS = 24
INITIAL_DAYS = 2555
PERIOD_DAYS = 180
HORIZON_DAYS = 180
LONG_HORIZON_DAYS = 170
NOMINAL_COVERAGE = 0.90
OVERCONFIDENT_BELOW = 0.80

# Settings of the forecaster, as recorded with each forecast run.
FORECAST_PARAMS = {
    "growth": "linear",
    "changepoint_prior_scale": "0.05",
    "yearly_order": "10",
    "seasonality_prior_scale": "10",
    "interval_width": "0.9",
    "horizon_months": "6",
}

FIT_SCHEMA = (
    "series_id long, n_obs long, start double, t_scale double, y_scale double, k double, m double, sigma_obs double, "
    "changepoints_t array<double>, delta array<double>, beta array<double>"
)
PARAM_COLUMNS = ["start", "t_scale", "y_scale", "k", "m", "sigma_obs", "changepoints_t", "delta", "beta"]


def seconds(date: Column) -> Column:
    """Seconds since 1970-01-01 of a date, independent of the session time zone."""
    return F.unix_date(date).cast("double") * F.lit(86400.0)


def fit_data(monthly: DataFrame) -> DataFrame:
    """``(series_id, ds, y)``: each series' months with a core YoY value."""
    return monthly.filter(F.col("cpi_core_yoy").isNotNull()).select("series_id", F.col("date").alias("ds"), F.col("cpi_core_yoy").alias("y"))


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    if len(pdf) < MIN_FIT_ROWS:
        return pd.DataFrame(columns=["series_id", "n_obs", *PARAM_COLUMNS])
    params = A.fit(pdf["sec"].to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float))
    return pd.DataFrame([{"series_id": int(pdf["series_id"].iloc[0]), **params}])


def forecast_fit(data: DataFrame) -> DataFrame:
    """One parameter row per series with at least 24 values."""
    return map_groups(data.select("series_id", "ds", "y", seconds(F.col("ds")).alias("sec")), ["series_id"], _fit_group, FIT_SCHEMA)


def trend_expr(ds: Column) -> Column:
    t = (seconds(ds) - F.col("start")) / F.col("t_scale")
    hinge = F.aggregate(F.zip_with("changepoints_t", "delta", lambda s, d: d * F.greatest(t - s, F.lit(0.0))), F.lit(0.0), lambda a, v: a + v)
    return F.col("y_scale") * (F.col("k") * t + F.col("m") + hinge)


def yearly_expr(ds: Column, order: int = A.YEARLY_ORDER) -> Column:
    days = F.unix_date(ds).cast("double")

    def term(acc, i):
        x = F.lit(2.0 * math.pi) * i * days / F.lit(A.YEARLY_PERIOD)
        return acc + F.element_at("beta", i * 2 - 1) * F.sin(x) + F.element_at("beta", i * 2) * F.cos(x)

    return F.col("y_scale") * F.aggregate(F.sequence(F.lit(1), F.lit(order)), F.lit(0.0), term)


def interval_bounds(params: pd.DataFrame, days: pd.Series) -> pd.DataFrame:
    """Per series, the interval at each of its dates (days since 1970-01-01, ascending)."""
    found = [
        A.interval(row, np.asarray(at, dtype=float) * A.DAY, [int(row["series_id"]) % (2**63), 0])
        for row, at in zip(params.to_dict("records"), days, strict=True)
    ]
    return pd.DataFrame({"lower": [lo for lo, _ in found], "upper": [hi for _, hi in found]})


def forecast_predict(data: DataFrame, params: DataFrame, horizon: int = 6, history: bool = True) -> DataFrame:
    """Point forecast, trend and yearly parts natively; 90% interval from seeded simulated paths.

    Rows are the months of each fitted series' history, unless ``history`` is false, and the ``horizon`` months after
    it. A series goes to its simulation as one row with an array of dates; future months get the same interval
    with and without the history.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon!r}")
    series = params
    if history:
        series = params.join(data.groupBy("series_id").agg(F.array_sort(F.collect_list("ds")).alias("past")), "series_id")
    else:
        series = params.withColumn("past", F.array().cast("array<date>"))
    last = F.date_from_unix_date(F.round((F.col("start") + F.col("t_scale")) / A.DAY).cast("int"))
    ahead = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda i: F.add_months(last, i))
    series = spread_evenly(series, "series_id").withColumn("ds", F.concat("past", ahead))
    simulate = F.pandas_udf(interval_bounds, "lower array<double>, upper array<double>")
    bounds = simulate(F.struct("series_id", *PARAM_COLUMNS), F.transform("ds", F.unix_date))
    dated = series.withColumn("bounds", bounds).select(
        "series_id", *PARAM_COLUMNS, F.size("past").alias("n_past"),
        F.posexplode(F.arrays_zip("ds", F.col("bounds.lower").alias("lower"), F.col("bounds.upper").alias("upper"))).alias("pos", "at"),
    )
    step, ds = F.col("pos") - F.col("n_past") + 1, F.col("at.ds")
    return dated.select(
        "series_id", ds.alias("ds"), (step > 0).alias("is_future"), F.when(step > 0, step).alias("step"),
        trend_expr(ds).alias("trend"), yearly_expr(ds).alias("yearly"), F.col("at.lower").alias("yhat_lower"), F.col("at.upper").alias("yhat_upper"),
    ).select("series_id", "ds", "is_future", "step", (F.col("trend") + F.col("yearly")).alias("yhat"), "yhat_lower", "yhat_upper", "trend", "yearly")


def backtest_cutoffs(data: DataFrame, initial: int = INITIAL_DAYS, period: int = PERIOD_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Cutoffs stepping back ``period`` days from ``last - horizon`` while ``initial`` days of history remain."""
    span = data.groupBy("series_id").agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    count = F.floor((F.datediff("_last", "_first") - F.lit(horizon) + F.lit(period) - F.lit(initial)) / F.lit(period))
    span = span.withColumn("_count", count).filter(F.col("_count") >= 1)
    return span.select(
        "series_id",
        F.explode(F.sequence(F.lit(0), F.col("_count").cast("int") - 1)).alias("_i"), "_last",
    ).select("series_id", F.date_sub("_last", F.lit(horizon) + F.col("_i") * F.lit(period)).alias("cutoff"))


BACKTEST_SCHEMA = "series_id long, cutoff date, ds date, y double, yhat double, yhat_lower double, yhat_upper double"


def _backtest_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    train = pdf[pdf["is_train"]]
    test = pdf[~pdf["is_train"]]
    cols = ["series_id", "cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper"]
    if len(train) < 2 or len(test) == 0:
        return pd.DataFrame(columns=cols)
    params = A.fit(train["sec"].to_numpy(dtype=float), train["y"].to_numpy(dtype=float))
    sec = test["sec"].to_numpy(dtype=float)
    yhat, _, _ = A.point_forecast(params, sec)
    seed = [int(pdf["series_id"].iloc[0]) % (2**63), int(pdf["cutoff_day"].iloc[0]) % (2**31)]
    lo, hi = A.interval(params, sec, seed)
    out = test[["series_id", "cutoff", "ds", "y"]].copy()
    out["yhat"], out["yhat_lower"], out["yhat_upper"] = yhat, lo, hi
    return out[cols]


def forecast_backtest(data: DataFrame, params: DataFrame, initial: int = INITIAL_DAYS, period: int = PERIOD_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Refit at every cutoff on rows up to it and predict the rows of the following ``horizon`` days."""
    fitted = data.join(params.select("series_id"), "series_id", "left_semi")
    cutoffs = backtest_cutoffs(fitted, initial, period, horizon)
    rows = fitted.join(cutoffs, "series_id").filter(F.col("ds") <= F.date_add("cutoff", horizon))
    rows = rows.select(
        "series_id", "cutoff", "ds", "y", seconds(F.col("ds")).alias("sec"), (F.col("ds") <= F.col("cutoff")).alias("is_train"),
        F.unix_date("cutoff").alias("cutoff_day"),
    )
    return map_groups(rows, ["series_id", "cutoff"], _backtest_group, BACKTEST_SCHEMA)


def horizon_metrics(backtest: DataFrame, window_share: float = 0.1) -> DataFrame:
    """Rolling MAPE and interval coverage by horizon in days over the backtest rows of each series.

    For horizon ``h`` the value is the mean over the ``w = max(1, floor(share * rows))`` rows ending
    with the last row of ``h`` in horizon order, the earliest horizon in the window counted in part.
    Per horizon only sums and counts are needed; the start of each window is found with an as-of
    lookup on cumulative counts (a union and one window per series), so no rows are paired. Rows whose true
    value is 0 have no percentage error: they count for coverage, but not in the mean of errors.
    """
    rows = backtest.select(
        "series_id",
        F.datediff("ds", "cutoff").alias("h"),
        F.try_divide(F.abs(F.col("y") - F.col("yhat")), F.abs(F.col("y"))).alias("ape"),
        ((F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))).cast("double").alias("cov"),
    )
    per_h = rows.groupBy("series_id", "h").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("ape"), F.lit(0.0)).alias("sum_a"), F.count("ape").alias("k"), F.sum("cov").alias("sum_c"))
    series = Window.partitionBy("series_id")
    upto = Window.partitionBy("series_id").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    per_h = per_h.select(
        "*",
        F.sum("n").over(upto).alias("cum_n"), F.sum("sum_a").over(upto).alias("cum_a"), F.sum("sum_c").over(upto).alias("cum_c"), F.sum("k").over(upto).alias("cum_k"),
        F.greatest(F.lit(1), F.floor(F.sum("n").over(series) * F.lit(window_share))).cast("long").alias("w"),
    )
    # segment rows: where each horizon's rows start in the sorted order, what came before, and its means
    segment = F.struct(
        (F.col("cum_n") - F.col("n")).alias("c0"),
        (F.col("cum_a") - F.col("sum_a")).alias("a0"),
        (F.col("cum_c") - F.col("sum_c")).alias("b0"),
        (F.col("cum_k") - F.col("k")).alias("k0"),
        (F.col("sum_a") / F.col("n")).alias("mean_a"),
        (F.col("k") / F.col("n")).alias("mean_k"),
        (F.col("sum_c") / F.col("n")).alias("mean_c"),
    )
    segments = per_h.select(
        "series_id", (F.col("cum_n") - F.col("n")).alias("key"), F.lit(0).alias("side"), segment.alias("seg"),
        F.lit(None).cast("int").alias("h"), F.lit(None).cast("double").alias("cum_a"), F.lit(None).cast("double").alias("cum_c"),
        F.lit(None).cast("long").alias("cum_k"), F.lit(None).cast("long").alias("w"),
    )
    # query rows: each horizon with enough rows asks for the segment holding its window start
    queries = per_h.filter(F.col("cum_n") >= F.col("w")).select(
        "series_id", (F.col("cum_n") - F.col("w")).alias("key"), F.lit(1).alias("side"),
        F.lit(None).cast(segments.schema["seg"].dataType).alias("seg"), "h", "cum_a", "cum_c", "cum_k", "w",
    )
    order = Window.partitionBy("series_id").orderBy("key", "side").rowsBetween(Window.unboundedPreceding, 0)
    found = segments.unionByName(queries).withColumn("_s", F.last("seg", ignorenulls=True).over(order)).filter(F.col("side") == 1)
    before_a = F.col("_s.a0") + (F.col("key") - F.col("_s.c0")) * F.col("_s.mean_a")
    before_k = F.col("_s.k0") + (F.col("key") - F.col("_s.c0")) * F.col("_s.mean_k")
    before_c = F.col("_s.b0") + (F.col("key") - F.col("_s.c0")) * F.col("_s.mean_c")
    return found.select(
        "series_id", F.col("h").alias("horizon_days"),
        F.try_divide(F.col("cum_a") - before_a, F.col("cum_k") - before_k).alias("mape"), ((F.col("cum_c") - before_c) / F.col("w")).alias("coverage"),
    )


def calibration_check(metrics: DataFrame, min_horizon: int = LONG_HORIZON_DAYS) -> DataFrame:
    """Mean error and coverage at long horizons; overconfident when coverage is below 0.80."""
    long = metrics.filter(F.col("horizon_days") >= min_horizon)
    out = long.groupBy("series_id").agg(F.avg("mape").alias("mean_mape"), F.avg("coverage").alias("mean_coverage"))
    return out.select(
        "series_id", "mean_mape", "mean_coverage", F.lit(NOMINAL_COVERAGE).alias("nominal_coverage"),
        (F.col("mean_coverage") < OVERCONFIDENT_BELOW).alias("overconfident"),
    )


def forecast_run_log(predictions: DataFrame, calibration: DataFrame) -> DataFrame:
    """One run record per fitted series: settings, the last forecast point and calibration when present."""
    last = predictions.groupBy("series_id").agg(F.max_by(F.struct("ds", "yhat", "yhat_lower", "yhat_upper"), "ds").alias("p"))
    joined = last.join(calibration, "series_id", "left")
    base = F.create_map(
        F.lit("last_yhat"), F.col("p.yhat"), F.lit("last_yhat_lower"), F.col("p.yhat_lower"), F.lit("last_yhat_upper"), F.col("p.yhat_upper")
    )
    cal = F.create_map(F.lit("mean_mape"), F.col("mean_mape"), F.lit("mean_coverage"), F.col("mean_coverage"))
    metrics = F.when(F.col("mean_mape").isNotNull(), F.map_concat(base, cal)).otherwise(base)
    params = F.create_map(*[F.lit(x) for kv in FORECAST_PARAMS.items() for x in kv])
    return joined.select("series_id", F.lit("forecast").alias("run_kind"), params.alias("params"), metrics.alias("metrics"), F.col("p.ds").alias("last_ds"))


def forecast_tail(predictions: DataFrame, months: int, max_months: int = 24) -> DataFrame:
    """The last ``months`` rows of each series' forecast, the months after its history.

    ``predictions`` must have been made for a horizon of exactly ``months``, so its last rows are the
    future ones. Dates become ISO text and values are rounded half to even to 2 decimals.
    """
    if isinstance(months, bool) or not isinstance(months, int) or not 1 <= months <= max_months:
        raise ValueError(f"months must be an integer in 1..{max_months}, got {months!r}")
    return predictions.filter(F.col("is_future")).select(
        "series_id", "step", F.date_format("ds", "yyyy-MM-dd").alias("ds"),
        *[F.bround(c, 2).alias(c) for c in ["yhat", "yhat_lower", "yhat_upper"]],
    )


def serve_requests(requests: DataFrame, predictions: DataFrame, max_horizon: int = 24):
    """Answer forecast requests from one forecast per series; returns ``(answers, rejects)``.

    A request needs a horizon in 1..``max_horizon`` and a fitted series; others are rejected with a
    reason. Values are rounded half to even to 2 decimals. A series' months travel as one array, so the requests, of
    which one series may have most, are joined once.
    """
    month = F.struct("step", "ds", *[F.bround(c, 2).alias(c) for c in ["yhat", "yhat_lower", "yhat_upper"]])
    months = predictions.filter(F.col("is_future")).groupBy("series_id").agg(F.array_sort(F.collect_list(month)).alias("_months"))
    in_range = F.coalesce(F.col("horizon_months").between(1, max_horizon), F.lit(False))
    reason = F.when(~in_range, "bad_horizon").when(F.col("_months").isNull(), "no_model")
    checked = requests.join(months, "series_id", "left").withColumn("reason", reason)
    rejects = checked.filter(F.col("reason").isNotNull()).select("request_id", "series_id", "requested_at", "horizon_months", "reason")
    answers = checked.filter(F.col("reason").isNull()).select(
        "request_id", "series_id", F.inline(F.slice("_months", F.lit(1), F.col("horizon_months")))
    )
    return answers, rejects
