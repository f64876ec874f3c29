"""Spreadsheet cell grids to typed rows: index observations and decision events.

A sheet arrives as one row per spreadsheet row: ``path``, ``row_no`` and ``cells`` by position. Row 0 is
a header, and a fixed number of title rows follow before the data; blank rows can sit anywhere.

Finding where the data starts is the only step that depends on row order inside a file: it takes the first
non-blank rows of each workbook, and all but a few per workbook are left out before they are sorted and shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.parsing import (
    decimal_number,
    is_blank,
    parse_bps,
    parse_meeting_date,
    parse_month,
    parse_rate,
    strip_ws,
)

# Row labels of the three components the study uses, exactly as the workbooks write them.
COMPONENT_LABELS = {
    "A) General Index": "general",
    "A.1) Food and beverages": "food",
    "A.5) Fuel and light": "fuel",
}


def non_blank_rows(cells: DataFrame) -> DataFrame:
    """Rows after the header (row 0) that have at least one non-blank cell.

    The cells are joined (nulls skip) and trimmed once: a row has text when anything is left, which is
    one test per row instead of one per cell.
    """
    has_text = F.length(strip_ws(F.array_join("cells", ""))) > 0
    return cells.filter(F.col("row_no") > 0).filter(F.coalesce(has_text, F.lit(False)))


def first_rows(rows: DataFrame, count: int) -> DataFrame:
    """``path, row_no`` without rows that have ``count`` others of their path before them in the same Arrow batch.

    What is left has the first ``count`` rows of every path. It is little where a workbook's rows lie together, so that
    neither a sort nor a shuffle has to take whole workbooks.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch.column("path").dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            order = np.lexsort((batch.column("row_no").to_numpy(zero_copy_only=False), path))
            late = np.zeros(len(order), dtype=bool)
            late[count:] = path[order[count:]] == path[order[:-count]]
            yield batch.take(pa.array(np.sort(order[~late])))

    return rows.mapInArrow(cut, rows.schema)


def data_start(non_blank: DataFrame, skip: int) -> DataFrame:
    """Per ``path``, the ``row_no`` of the ``skip``-th non-blank row after the header (0 when ``skip`` is 0).

    Paths with fewer than ``skip`` such rows have no row, so they yield no data.
    """
    if skip <= 0:
        return non_blank.select("path").distinct().withColumn("start_row", F.lit(0))
    first = F.row_number().over(Window.partitionBy("path").orderBy("row_no"))
    titles = first_rows(non_blank.select("path", "row_no"), skip).withColumn("k", first).filter(F.col("k") <= skip)
    starts = titles.groupBy("path").agg(F.max("row_no").alias("start_row"), F.count(F.lit(1)).alias("n"))
    return starts.filter(F.col("n") == skip).select("path", "start_row")


def sheet_data_rows(cells: DataFrame, skip: int, keep: Column | None = None) -> DataFrame:
    """Non-blank rows after the header and the first ``skip`` non-blank title rows of each sheet.

    ``keep`` optionally narrows the rows returned (for example to wanted labels); any row it keeps must
    be non-blank, so the blank-row test then runs only where the data start is found.
    """
    start = data_start(non_blank_rows(cells), skip)
    rows = cells.filter(F.col("row_no") > 0)
    rows = rows.filter(keep) if keep is not None else non_blank_rows(cells)
    return rows.join(start, "path").filter(F.col("row_no") > F.col("start_row")).drop("start_row")


def index_observations(index_cells: DataFrame, skip: int = 4, labels: dict[str, str] | None = None) -> DataFrame:
    """Long monthly observations of the three index components, parsed from workbook rows.

    Cell 1 is the month (``JAN-2013``, any case), cell 2 the row label and cell 8 the combined value.
    Rows with another month layout or another label are dropped; a value that is not a number is null.
    Repeated rows stay: a later step rejects series whose months repeat.
    """
    labels = labels or COMPONENT_LABELS
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    rows = sheet_data_rows(index_cells, skip, keep=F.get("cells", 2).isin(list(labels)))
    return (
        rows.select(
            "series_id",
            "path",
            "row_no",
            parse_month(F.get("cells", 1)).alias("date"),
            F.element_at(mapping, F.get("cells", 2)).alias("component"),
            decimal_number(F.get("cells", 8)).alias("value"),
        )
        .filter(F.col("date").isNotNull() & F.col("component").isNotNull())
    )


def index_sheet_audit(index_cells: DataFrame, skip: int = 4) -> DataFrame:
    """Per workbook, how many component rows were read, and how many were lost or spoilt, by cause.

    ``n_kept`` rows are those of :func:`index_observations`. ``n_label_lost`` rows have a readable month but a label
    with other letter case or outer white space, ``n_month_lost`` ones the right label but no readable month. Of the
    kept rows, ``n_value_null`` have no number, and ``n_repeated`` share month and component with another row of
    the series.
    """
    exact, loose = F.get("cells", 2), F.lower(strip_ws(F.get("cells", 2)))
    rows = sheet_data_rows(index_cells, skip, keep=loose.isin([label.lower() for label in COMPONENT_LABELS]))
    right, date = exact.isin(list(COMPONENT_LABELS)), parse_month(F.get("cells", 1))
    rows = rows.select(
        "series_id", "path", loose.alias("label"), date.alias("date"), right.alias("right"), decimal_number(F.get("cells", 8)).alias("value")
    )
    kept = F.col("right") & F.col("date").isNotNull()
    counts = rows.groupBy("series_id", "path", "label", "date").agg(
        F.count_if(kept).alias("n_kept"),
        F.count_if(~F.col("right") & F.col("date").isNotNull()).alias("n_label_lost"),
        F.count_if(F.col("right") & F.col("date").isNull()).alias("n_month_lost"),
        F.count_if(kept & F.col("value").isNull()).alias("n_value_null"),
    )
    in_series = F.sum("n_kept").over(Window.partitionBy("series_id", "label", "date"))
    counts = counts.withColumn("n_repeated", F.when(in_series > 1, F.col("n_kept")).otherwise(0))
    names = ["n_kept", "n_label_lost", "n_month_lost", "n_value_null", "n_repeated"]
    totals = counts.groupBy("series_id", "path").agg(*[F.sum(n).alias(n) for n in names])
    books = index_cells.select("series_id", "path").distinct().join(totals, ["series_id", "path"], "left")
    return books.select("series_id", "path", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])


def decision_events(decision_cells: DataFrame, skip: int = 3) -> DataFrame:
    """Policy decisions parsed from decision workbook rows: date, rate, signed bps change and label.

    Rows without a valid meeting date (footnotes, notes) are dropped; repeated meeting rows stay.
    """
    rows = sheet_data_rows(decision_cells, skip, keep=~is_blank(F.get("cells", 1)))
    parsed = rows.select(
        "series_id",
        "path",
        "row_no",
        parse_meeting_date(F.get("cells", 1)).alias("date"),
        parse_rate(F.get("cells", 2)).alias("repo_rate"),
        F.get("cells", 3).alias("raw_decision"),
        parse_bps(F.get("cells", 3)).alias("bps_change"),
    ).filter(F.col("date").isNotNull())
    return decision_labels(parsed)


def decision_labels(events: DataFrame) -> DataFrame:
    """Add ``is_hike`` and ``decision`` (hike, cut or hold) from the sign of ``bps_change``."""
    bps = F.col("bps_change")
    return events.withColumn("is_hike", F.when(bps > 0, 1).otherwise(0).cast("int")).withColumn(
        "decision", F.when(bps > 0, "hike").when(bps < 0, "cut").otherwise("hold")
    )
