"""Exploratory summaries and chart tables over the prepared panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators import features as feat
from macropanel.operators import summaries as S
from macropanel.plans.panel import panel
from macropanel.sources import files


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly index rows and first and last month per series."""
    return S.series_coverage(panel(spark, folder).monthly)


def decision_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Meetings per decision label and series."""
    return S.decision_distribution(panel(spark, folder).events)


def year_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Year by month grid of core YoY per series."""
    return S.year_month_pivot(panel(spark, folder).monthly)


def component_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of food, fuel and core YoY with headline YoY per series."""
    return S.component_correlations(panel(spark, folder).monthly)


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly mean YoY rates per series."""
    return S.yearly_summary(panel(spark, folder).monthly)


def misattribution(spark: SparkSession, folder: str) -> DataFrame:
    """Hikes that came while food inflation exceeded core, per series."""
    return S.misattribution(panel(spark, folder).features)


def regional_misattribution(spark: SparkSession, folder: str) -> DataFrame:
    """Hike misattribution summed per catalogued region."""
    p = panel(spark, folder)
    return S.regional_misattribution(S.misattribution(p.features), p.catalog)


def decision_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Hike and cut markers of the rate chart."""
    return S.decision_markers(panel(spark, folder).events)


def component_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Component YoY lines beside the target and ceiling."""
    return S.component_bands(panel(spark, folder).monthly)


def rate_step_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Rate line on the monthly calendar from meetings dated on a month's first day."""
    p = panel(spark, folder)
    return feat.rate_step_fill(p.monthly, p.events)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest inflation rates and policy rate per series."""
    p = panel(spark, folder)
    return S.latest_snapshot(p.monthly, p.events)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Hike share of complete meeting rows per series."""
    return S.class_balance(panel(spark, folder).complete)


def fiscal_years(spark: SparkSession, folder: str) -> DataFrame:
    """Fiscal years whose minutes listings are needed, per series."""
    return S.fiscal_years(panel(spark, folder).events)


def feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median feature row per series: the attribution baseline."""
    return S.feature_medians(panel(spark, folder).complete)


def asof_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly core YoY with the policy rate in force."""
    return panel(spark, folder).rate_panel


def first_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month changes of core YoY and the rate."""
    return feat.first_difference(panel(spark, folder).rate_panel)


def exploratory_study(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole exploratory job: writes every summary and chart table, returns counts per series."""
    p = panel(spark, folder)
    out = out_dir or p.output_dir("exploratory_study")
    corr = S.component_correlations(p.monthly)
    yearly = S.yearly_summary(p.monthly)
    files.csv_sink(corr, f"{out}/component_correlations_csv")
    files.csv_sink(yearly, f"{out}/yearly_summary_csv")
    tables = {
        "year_month_pivot": S.year_month_pivot(p.monthly),
        "decision_markers": S.decision_markers(p.events),
        "component_bands": S.component_bands(p.monthly),
        "rate_step_fill": feat.rate_step_fill(p.monthly, p.events),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    corr_w = spark.read.option("header", True).schema(corr.schema).csv(f"{out}/component_correlations_csv")
    yearly_w = spark.read.option("header", True).schema(yearly.schema).csv(f"{out}/yearly_summary_csv")
    markers_w = spark.read.parquet(f"{out}/decision_markers")
    series = p.monthly.select("series_id").distinct()
    n_years = yearly_w.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_years"))
    n_corr = corr_w.groupBy("series_id").agg(F.count("correlation_with_headline").alias("n_correlations"))
    n_markers = markers_w.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_markers"))
    joined = series.join(n_years, "series_id", "left").join(n_corr, "series_id", "left").join(n_markers, "series_id", "left")
    return joined.select(
        "series_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_years", "n_correlations", "n_markers"]],
    )
