"""Meeting feature matrix and the monthly rate panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.indices import YOY
from macropanel.operators.joins import asof_backward
from macropanel.sources.tables import FEATURES

EVENT_COLUMNS = ["series_id", "path", "row_no", "date", "repo_rate", "raw_decision", "bps_change", "is_hike", "decision"]
FEATURE_COLUMNS = [*EVENT_COLUMNS, *FEATURES]


def meeting_order() -> Window:
    """Meetings of a series in time order; repeated rows are ordered by their sheet position."""
    return Window.partitionBy("series_id").orderBy("date", "path", "row_no")


def event_features(events: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each decision with the latest monthly YoY rates dated on or before it, two core lags and a 3-meeting mean.

    The monthly row is taken whole (nulls included) with no staleness limit. ``core_3m_avg`` spans three
    meetings, not three months, and is null unless all three values are present.
    """
    joined = asof_backward(events, monthly, ["series_id"], "date", "date", YOY, match_col="_m")
    joined = joined.select(*EVENT_COLUMNS, *[F.col(f"_m.{c}").alias(c) for c in YOY])
    order = meeting_order()
    core = F.col("cpi_core_yoy")
    frame = order.rowsBetween(-2, 0)
    return joined.select(
        *EVENT_COLUMNS,
        *YOY,
        F.lag(core, 1).over(order).alias("core_lag1"),
        F.lag(core, 2).over(order).alias("core_lag2"),
        F.when(F.count(core).over(frame) == 3, F.avg(core).over(frame)).alias("core_3m_avg"),
    )


def complete_cases(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with every model input present."""
    return features.na.drop(subset=columns or FEATURES)


def asof_rate(monthly: DataFrame, events: DataFrame) -> DataFrame:
    """Each month with non-null core YoY and the policy rate in force on its first day.

    The latest decision dated on or before the month wins, the largest ``row_no`` among equal dates; a
    null rate or a month before any decision drops the month.
    """
    months = monthly.filter(F.col("cpi_core_yoy").isNotNull()).select("series_id", "date", "cpi_core_yoy")
    joined = asof_backward(months, events, ["series_id"], "date", "date", ["repo_rate"], right_order=["row_no"])
    return joined.select("series_id", "date", "cpi_core_yoy", F.col("_match.repo_rate").alias("repo_rate")).filter(
        F.col("repo_rate").isNotNull()
    )


def first_difference(rate_panel: DataFrame) -> DataFrame:
    """Row-to-row change of core YoY and of the rate, in date order; null on a series' first row."""
    order = Window.partitionBy("series_id").orderBy("date")
    return rate_panel.select(
        "series_id",
        "date",
        (F.col("cpi_core_yoy") - F.lag("cpi_core_yoy").over(order)).alias("core_diff"),
        (F.col("repo_rate") - F.lag("repo_rate").over(order)).alias("repo_diff"),
    )


def rate_step_fill(monthly: DataFrame, events: DataFrame) -> DataFrame:
    """The rate of a meeting dated exactly on a month's first day, carried forward over later months.

    Meetings on other days never match, so most months stay null; this mirrors the chart line it feeds.
    """
    on_day = events.groupBy("series_id", "date").agg(F.max_by("repo_rate", "row_no").alias("matched_rate"))
    months = monthly.select("series_id", "date").join(on_day, ["series_id", "date"], "left")
    order = Window.partitionBy("series_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "series_id", "date", "matched_rate", F.last("matched_rate", ignorenulls=True).over(order).alias("repo_rate")
    )
