"""Per-series summaries and chart tables of the exploratory study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.parsing import fiscal_year_label
from macropanel.operators.indices import YOY
from macropanel.sources.tables import FEATURES

# Inflation target and tolerance ceiling drawn on the band chart, in per cent.
TARGET = 4.0
CEILING = 6.0

# Components compared with headline inflation, with their display names.
CORRELATION_COMPONENTS = [
    ("Food (supply)", "cpi_food_yoy"),
    ("Fuel (supply)", "cpi_fuel_yoy"),
    ("Core (demand)", "cpi_core_yoy"),
]


def series_coverage(monthly: DataFrame) -> DataFrame:
    """Row count and first and last month per series."""
    return monthly.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def decision_distribution(events: DataFrame) -> DataFrame:
    """Meetings per decision label and series; repeated rows count each time."""
    return events.groupBy("series_id", "decision").agg(F.count(F.lit(1)).alias("n_meetings"))


def year_month_pivot(monthly: DataFrame) -> DataFrame:
    """Year by month grid of core YoY (the heat map); years without any value are left out."""
    rows = monthly.filter(F.col("cpi_core_yoy").isNotNull()).select(
        "series_id", F.year("date").alias("year"), F.month("date").alias("month"), "cpi_core_yoy"
    )
    grid = rows.groupBy("series_id", "year").pivot("month", list(range(1, 13))).agg(F.avg("cpi_core_yoy"))
    return grid.select("series_id", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def _pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over pairwise complete rows; null with fewer than 2 rows or zero variance."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    var_x = F.var_pop(xs)
    var_y = F.var_pop(ys)
    return F.when((n >= 2) & (var_x > 0) & (var_y > 0), F.corr(xs, ys))


def component_correlations(monthly: DataFrame, decimals: int = 3) -> DataFrame:
    """Correlation of food, fuel and core YoY with headline YoY per series, rounded half to even."""
    aggs = [F.bround(_pearson(F.col(c), F.col("cpi_general_yoy")), decimals).alias(name) for name, c in CORRELATION_COMPONENTS]
    wide = monthly.groupBy("series_id").agg(*aggs)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("component"), F.col(f"`{name}`").alias("v")) for name, _ in CORRELATION_COMPONENTS])
    )
    return wide.select("series_id", pairs.alias("p")).select(
        "series_id", "p.component", F.col("p.v").alias("correlation_with_headline")
    )


def yearly_summary(monthly: DataFrame, decimals: int = 2) -> DataFrame:
    """Yearly mean of the four YoY rates per series, rounded half to even; all-null years are kept."""
    return monthly.groupBy("series_id", F.year("date").alias("year")).agg(
        *[F.bround(F.avg(c), decimals).alias(c) for c in YOY]
    )


def misattribution(features: DataFrame) -> DataFrame:
    """Hikes, hikes with food YoY strictly above core YoY, and their share in per cent (1 decimal).

    A hike with a missing rate counts in the total only; a series without hikes reports 0.0.
    """
    hike = F.col("is_hike") == 1
    supply = hike & (F.col("cpi_food_yoy") > F.col("cpi_core_yoy"))
    counts = features.groupBy("series_id").agg(
        F.count_if(hike).alias("total_hikes"), F.count_if(F.coalesce(supply, F.lit(False))).alias("supply_dominant_hikes")
    )
    return counts.withColumn("pct_supply_dominant", share_pct(F.col("supply_dominant_hikes"), F.col("total_hikes")))


def share_pct(part: Column, total: Column) -> Column:
    """``100 * part / total`` rounded half to even to 1 decimal, 0.0 when the total is 0."""
    return F.coalesce(F.bround(F.try_divide(part * F.lit(100.0), total), 1), F.lit(0.0))


def regional_misattribution(per_series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Misattribution counts summed over the catalogued series of each region."""
    joined = per_series.join(catalog.select("series_id", "region_code"), "series_id")
    sums = joined.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("total_hikes").alias("total_hikes"),
        F.sum("supply_dominant_hikes").alias("supply_dominant_hikes"),
    )
    return sums.withColumn("pct_supply_dominant", share_pct(F.col("supply_dominant_hikes"), F.col("total_hikes")))


def decision_markers(events: DataFrame) -> DataFrame:
    """Date and rate of every hike and cut: the chart markers."""
    return events.filter(F.col("decision").isin("hike", "cut")).select(
        "series_id", "path", "row_no", "date", "repo_rate", "decision"
    )


def component_bands(monthly: DataFrame, target: float = TARGET, ceiling: float = CEILING) -> DataFrame:
    """Long table of the four YoY lines beside the target and the ceiling."""
    names = [("general", "cpi_general_yoy"), ("food", "cpi_food_yoy"), ("fuel", "cpi_fuel_yoy"), ("core", "cpi_core_yoy")]
    long = monthly.select(
        "series_id",
        "date",
        F.explode(F.array(*[F.struct(F.lit(n).alias("component"), F.col(c).alias("value")) for n, c in names])).alias("b"),
    ).select("series_id", "date", "b.component", "b.value")
    return long.select(
        "*",
        F.lit(target).alias("target"),
        F.lit(ceiling).alias("ceiling"),
        (F.col("value") > F.lit(ceiling)).alias("above_ceiling"),
    )


def latest_snapshot(monthly: DataFrame, events: DataFrame) -> DataFrame:
    """Latest YoY rates with their month and the latest policy rate with its meeting date, per series."""
    idx = monthly.groupBy("series_id").agg(F.max_by(F.struct("date", *YOY), "date").alias("m"))
    idx = idx.select("series_id", F.col("m.date").alias("index_date"), *[F.col(f"m.{c}").alias(c) for c in YOY])
    rate = events.groupBy("series_id").agg(F.max_by(F.struct("date", "repo_rate"), F.struct("date", "row_no")).alias("r"))
    rate = rate.select("series_id", F.col("r.date").alias("rate_date"), F.col("r.repo_rate").alias("repo_rate"))
    return idx.join(rate, "series_id", "full").select("series_id", "index_date", *YOY, "rate_date", "repo_rate")


def class_balance(complete: DataFrame) -> DataFrame:
    """Hike share among complete rows and the accuracy of always predicting no hike."""
    counts = complete.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_hike") == 1).alias("n_hikes")
    )
    rate = F.col("n_hikes") / F.col("n_rows")
    return counts.withColumn("hike_rate", rate).withColumn("majority_accuracy", F.lit(1.0) - rate)


def fiscal_years(events: DataFrame) -> DataFrame:
    """Distinct April-to-March fiscal-year labels of each series' meetings."""
    return events.select("series_id", fiscal_year_label(F.col("date")).alias("fiscal_year")).distinct()


def feature_medians(complete: DataFrame) -> DataFrame:
    """Exact median of each feature per series (mean of the two middle values for an even count)."""
    return complete.groupBy("series_id").agg(*[F.median(c).alias(c) for c in FEATURES])
