"""Joins the optimizer has no operator for: backward as-of lookups and nearest-date matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    payload: Sequence[str],
    right_order: Sequence[str] = (),
    match_col: str = "_match",
) -> DataFrame:
    """Attach to each left row the latest right row of the same key dated on or before it.

    The right row is taken whole, as a struct in ``match_col``, so a null field is never filled from an
    older row. Among right rows sharing a date the last in ``right_order`` wins. There is no staleness
    limit; a left row with no earlier right row gets a null struct.

    Both sides are unioned and one window, partitioned by the key and ordered by date with right rows
    first on equal dates, carries the last right struct forward. This is a single shuffle on ``by``
    and emits no row pairs.
    """
    rest = [c for c in left.columns if c not in by]
    left_struct = F.struct(*[F.col(c) for c in rest])
    right_struct = F.struct(*[F.col(c) for c in payload])
    right_type = right.select(right_struct.alias("s")).schema["s"].dataType
    left_type = left.select(left_struct.alias("s")).schema["s"].dataType
    order_cols = list(right_order)
    l_side = left.select(
        *[F.col(c) for c in by],
        F.col(left_on).cast("date").alias("_ts"),
        F.lit(1).alias("_side"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(order_cols)],
        left_struct.alias("_left"),
        F.lit(None).cast(right_type).alias("_right"),
    )
    r_side = right.select(
        *[F.col(c) for c in by],
        F.col(right_on).cast("date").alias("_ts"),
        F.lit(0).alias("_side"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.lit(None).cast(left_type).alias("_left"),
        right_struct.alias("_right"),
    )
    w = (
        Window.partitionBy(*by)
        .orderBy("_ts", "_side", *[f"_o{i}" for i in range(len(order_cols))])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = l_side.unionByName(r_side).withColumn(match_col, F.last("_right", ignorenulls=True).over(w))
    # key columns stay top-level so later operators keyed on them reuse this partitioning
    out = [F.col(c) if c in by else F.col(f"_left.{c}").alias(c) for c in left.columns]
    return merged.filter(F.col("_side") == 1).select(*out, match_col)
