"""File and table sinks and sources: headed CSV, catalog or JDBC tables, JSON link catalogs, text corpora."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Stands for a bare empty CSV field while reading; no written text contains a NUL character.
NULL_MARKER = "\u0000"


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType, date_columns: tuple[str, ...] = (), multi_line: bool = True
) -> DataFrame:
    """Read a headed CSV with an explicit schema; date columns given as text are typed.

    An empty field is null, while a quoted empty field (``""``, as :func:`csv_sink` writes an empty
    string) stays an empty string, so a table written and read back is unchanged. Quoted fields may hold
    line breaks; that reads each file in one task, so pass ``multi_line=False`` for a few very large
    files known to have none (a folder written by :func:`csv_sink` has one file per partition).
    """
    # the parser reports a bare empty field as ``nullValue``; a marker no text holds keeps "" apart from it
    reader = spark.read.schema(schema).option("header", True).option("nullValue", NULL_MARKER).option("emptyValue", "")
    reader = reader.option("multiLine", multi_line)
    df = reader.csv(path)
    for c in date_columns:
        df = df.withColumn(c, F.to_date(c))
    return df


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a result table as headed CSV into a new folder (ISO dates, no index column).

    Text is written as it is: Spark's writer would otherwise trim blanks at both ends of every value.
    """
    writer = df.write.mode("errorifexists").option("header", True).option("dateFormat", "yyyy-MM-dd")
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.csv(path)


def table_replace(
    df: DataFrame, name: str, jdbc_url: str | None = None, properties: dict | None = None, folder: str | None = None
) -> None:
    """Replace a database table in full.

    With a JDBC URL the database table is overwritten. Otherwise the rows are written to ``folder``, a new
    folder of this run, and the catalog table ``name`` is pointed at it: an earlier external table of that
    name loses only its catalog entry, so no earlier files are deleted. A managed table of that name is
    not touched; that is reported as an error.
    """
    if jdbc_url:
        df.write.mode("overwrite").jdbc(jdbc_url, name, properties=properties or {})
        return
    if not folder:
        raise ValueError("a new folder for the table's files is required")
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(folder)
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; it is left as it is")
        spark.sql(f"DROP TABLE {quoted}")
    spark.catalog.createTable(name, path=folder, source="parquet")


def key_ranges(keys: DataFrame, column: str, parts: int) -> list[str]:
    """Up to ``parts`` conditions on ``column`` that together hold every row of ``keys`` once, with about equal numbers of rows.

    Bounds are approximate quantiles, so a gap or a crowd among the keys doesn't leave one condition with most rows.
    """
    cuts = keys.agg(F.percentile_approx(column, [i / parts for i in range(1, parts)], 1000)).first()[0] if parts > 1 else []
    cuts = sorted(set(cuts or []))
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} > {a} AND {column} <= {b}" for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [f"{column} <= {cuts[0]} OR {column} IS NULL", *inner, f"{column} > {cuts[-1]}"]


def table_scan(
    spark: SparkSession,
    name: str,
    jdbc_url: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole database table, over JDBC in ``num_partitions`` tasks split on an integer ``partition_column``.

    Without ``partition_column`` the table's first integer column is taken, and without ``bounds`` its values are read
    first to find ranges with about equal numbers of rows. A table without an integer column is read in one task.
    """
    if not jdbc_url:
        return spark.table(name)
    properties = properties or {}
    if partition_column and bounds:
        return spark.read.jdbc(
            jdbc_url, name, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=num_partitions, properties=properties,
        )
    whole = spark.read.jdbc(jdbc_url, name, properties=properties)
    column = partition_column or next((f.name for f in whole.schema if isinstance(f.dataType, T.IntegralType)), None)
    if column is None:
        return whole
    return spark.read.jdbc(jdbc_url, name, predicates=key_ranges(whole.select(column), column, num_partitions), properties=properties)


LINK = T.StructType([T.StructField("text", T.StringType()), T.StructField("href", T.StringType())])
CATALOG_TYPE = T.MapType(T.StringType(), T.ArrayType(LINK))


def links_to_catalog_json(links: DataFrame, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Fold flat links back into one JSON catalog per key: fiscal year to the ordered link list."""
    per_year = links.groupBy(*keys, "fiscal_year").agg(
        F.array_sort(F.collect_list(F.struct("pos", "text", "href"))).alias("l")
    )
    per_year = per_year.select(*keys, "fiscal_year", F.transform("l", lambda x: F.struct(x["text"].alias("text"), x["href"].alias("href"))).alias("links"))
    return per_year.groupBy(*keys).agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("fiscal_year", "links")))).alias("catalog_json")
    )


def store_uri(folder: str) -> str:
    """``folder`` as Arrow's file systems take it; Spark also writes local paths as ``file:/path``."""
    return re.sub("^file:/+", "file:///", folder) if ":/" in folder else os.path.abspath(folder)


def write_text_corpus(docs: DataFrame, folder: str) -> None:
    """Write each row's text to ``<folder>/series_id=<id>/<date>.txt`` as UTF-8; files that exist are left as they are.

    Tasks write through Arrow's file systems, so ``folder`` can be a local path or a URI of a shared store. A text
    gets its name only when it is complete, so a lost task leaves no partial document.
    """
    root = store_uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for row in batch.to_pylist():
                home = f"{base}/series_id={row['series_id']}"
                target = f"{home}/{row['date'].isoformat()}.txt"
                if store.get_file_info(target).type == fs.FileType.NotFound:
                    store.create_dir(home)
                    draft = f"{home}/_{uuid.uuid4().hex}"
                    with store.open_output_stream(draft, compression=None) as out:
                        out.write((row["text"] or "").encode())
                    store.move(draft, target)
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    docs.select("series_id", "date", "text").mapInArrow(write, "n bigint").write.format("noop").mode("overwrite").save()


def read_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One document per file named ``yyyy-MM-dd.txt``: the series of its folder, its date and its whole text.

    Spark's own readers leave out empty files, so tasks read through Arrow's file systems, each some series' folders.
    """
    root = store_uri(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(root)
        for batch in batches:
            for home, series in zip(batch.column("home").to_pylist(), batch.column("series_id").to_pylist(), strict=True):
                for info in store.get_file_info(fs.FileSelector(home)):
                    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}\.txt", info.base_name):
                        with store.open_input_stream(info.path, compression=None) as file:
                            text = file.read().decode()
                        yield pa.RecordBatch.from_pydict({"series_id": [series], "day": [info.base_name[:10]], "text": [text]})

    store, base = fs.FileSystem.from_uri(root)
    folders = [f for f in store.get_file_info(fs.FileSelector(base, allow_not_found=True)) if re.fullmatch("series_id=-?[0-9]+", f.base_name)]
    homes = spark.createDataFrame([(f.path, int(f.base_name[10:])) for f in folders], "home string, series_id bigint")
    texts = homes.mapInArrow(read, "series_id bigint, day string, text string")
    return texts.select("series_id", F.try_to_date("day", "yyyy-MM-dd").alias("date"), "text").filter(F.col("date").isNotNull())
