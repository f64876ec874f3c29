"""Explicit schemas of the raw input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CELL_ROWS = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FEATURES = [
    "cpi_general_yoy",
    "cpi_food_yoy",
    "cpi_fuel_yoy",
    "cpi_core_yoy",
    "core_lag1",
    "core_lag2",
    "core_3m_avg",
]

SCHEMAS: dict[str, T.StructType] = {
    "index_sheet_cells": _CELL_ROWS,
    "decision_sheet_cells": _CELL_ROWS,
    "link_catalogs": T.StructType(
        [
            T.StructField("catalog_id", T.LongType()),
            T.StructField("series_id", T.LongType()),
            T.StructField("crawled_at", T.TimestampType()),
            T.StructField("catalog_json", T.StringType()),
        ]
    ),
    "minutes_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("series_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("html", T.StringType()),
        ]
    ),
    "score_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("series_id", T.LongType()),
            T.StructField("requested_at", T.TimestampType()),
        ]
        + [T.StructField(f, T.DoubleType()) for f in FEATURES]
        + [T.StructField("kind", T.StringType())]
    ),
    "forecast_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("series_id", T.LongType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("horizon_months", T.IntegerType()),
        ]
    ),
    "review_log": T.StructType(
        [
            T.StructField("series_id", T.LongType()),
            T.StructField("meeting_date", T.DateType()),
            T.StructField("reviewed_at", T.TimestampType()),
            T.StructField("stated_emphasis", T.StringType()),
            T.StructField("agreement_verdict", T.StringType()),
            T.StructField("summary", T.StringType()),
            T.StructField("explanation", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    ),
    "series_catalog": T.StructType(
        [
            T.StructField("series_id", T.LongType()),
            T.StructField("series_name", T.StringType()),
            T.StructField("region_code", T.StringType()),
            T.StructField("basket", T.StringType()),
            T.StructField("food_weight", T.DoubleType()),
            T.StructField("fuel_weight", T.DoubleType()),
            T.StructField("index_path", T.StringType()),
            T.StructField("decision_path", T.StringType()),
            T.StructField("minutes_host", T.StringType()),
            T.StructField("listed_at", T.TimestampType()),
        ]
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema, so column types never drift."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
