"""Monthly wide price index per series: component levels, core index and year-over-year rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Basket weights of food and fuel used when the catalog gives none.
DEFAULT_FOOD_WEIGHT = 0.4563
DEFAULT_FUEL_WEIGHT = 0.0666

COMPONENTS = ["general", "food", "fuel"]
LEVELS = ["cpi_general", "cpi_food", "cpi_fuel", "cpi_core"]
YOY = [f"{x}_yoy" for x in LEVELS]

INDEX_COLUMNS = ["series_id", "date", "month_str", *LEVELS, *YOY]


def component_months(observations: DataFrame) -> DataFrame:
    """One row per series and month: each component's value and how often it occurs.

    One aggregation keyed by (series, month) aligns the three components, like a three-way join on the
    month but in a single shuffle, and keeps the counts so repeated months can be detected.
    """
    aggs = []
    for c in COMPONENTS:
        is_c = F.col("component") == c
        aggs.append(F.count_if(is_c).alias(f"n_{c}"))
        aggs.append(F.max(F.when(is_c, F.col("value"))).alias(f"cpi_{c}"))
    months = observations.groupBy("series_id", "date").agg(*aggs)
    return months.withColumn("repeated", F.greatest(*[F.col(f"n_{c}") for c in COMPONENTS]) > 1)


def core_index(general: Column, food: Column, fuel: Column, food_weight: Column, fuel_weight: Column) -> Column:
    """Headline minus the weighted food and fuel levels; deliberately not rebased to 100."""
    return general - (food * food_weight + fuel * fuel_weight)


def yoy_change(level: Column, order: Window, periods: int = 12) -> Column:
    """Percent change against ``periods`` rows earlier; null when the base is missing, null or zero."""
    return (F.try_divide(level, F.lag(level, periods).over(order)) - F.lit(1.0)) * F.lit(100.0)


def index_monthly(
    observations: DataFrame,
    catalog: DataFrame | None = None,
    food_weight: float = DEFAULT_FOOD_WEIGHT,
    fuel_weight: float = DEFAULT_FUEL_WEIGHT,
) -> DataFrame:
    """Wide monthly index table per series from long observations.

    A series in which some month repeats a component is rejected whole (its index would be ambiguous).
    Months lacking a component are dropped. The core index uses the catalog's basket weights, falling
    back to the given defaults; YoY counts rows, so a missing month shifts the base.
    """
    months = component_months(observations)
    bad = F.max(F.col("repeated").cast("int")).over(Window.partitionBy("series_id"))
    months = months.withColumn("_bad", bad).filter(F.col("_bad") == 0)
    months = months.filter((F.col("n_general") > 0) & (F.col("n_food") > 0) & (F.col("n_fuel") > 0))
    if catalog is not None:
        weights = catalog.select("series_id", "food_weight", "fuel_weight")
        months = months.join(weights, "series_id", "left")
        wf = F.coalesce(F.col("food_weight"), F.lit(food_weight))
        wu = F.coalesce(F.col("fuel_weight"), F.lit(fuel_weight))
    else:
        wf, wu = F.lit(food_weight), F.lit(fuel_weight)
    wide = months.select(
        "series_id",
        "date",
        "cpi_general",
        "cpi_food",
        "cpi_fuel",
        core_index(F.col("cpi_general"), F.col("cpi_food"), F.col("cpi_fuel"), wf, wu).alias("cpi_core"),
    )
    order = Window.partitionBy("series_id").orderBy("date")
    for level in LEVELS:
        wide = wide.withColumn(f"{level}_yoy", yoy_change(F.col(level), order))
    wide = wide.withColumn("month_str", F.upper(F.date_format("date", "MMM-yyyy")))
    return wide.select(*INDEX_COLUMNS)
