"""Cut a corpus into shards that all carry the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from macropanel.llm.scratch import stored

BUCKETS = 1024


def _positions(rows: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Number ``rows`` from 0 within ``group`` by ``bucket`` and then ``order``, without sorting a group in one task.

    The counts of the buckets, at most ``BUCKETS`` per group, give every bucket its first number.
    """
    counts = rows.groupBy(*group, "bucket").agg(F.count("*").alias("held"))
    before = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(*group, "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy(*group, "bucket").orderBy(*order)
    numbered = rows.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(firsts, [*group, "bucket"]).withColumn(name, F.col("first") + F.col("place")).drop("first", "place")


def stratified_shards(
    docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", stratum: str = "source"
) -> DataFrame:
    """Interleave the sources in proportion, then cut the sequence into equal shards.

    Every source's rows are shuffled by a seeded hash; row ``i`` of ``n`` gets the fractional rank
    ``(i + 1/2) / n``. The corpus sorted by that rank has the mixture everywhere, so each of the ``shards``
    consecutive cuts has it too, and their row counts differ by one at most.

    Returns ``id_col, source, size`` (UTF-8 bytes plus 1; a null text has none), ``text_crc32``, ``shard`` and
    ``slot`` (from 0 without gaps). Null sources form a source of their own; repeated rows are placed one by one;
    an empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("stratum"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = rows.withColumn("mix", F.xxhash64(F.lit(seed), "id", "size", "text_crc32"))
    rows = stored(rows.withColumn("bucket", F.shiftrightunsigned("mix", 54).cast("int")))  # texts are read once
    ranked = _positions(rows, ["stratum"], [F.col("mix"), F.col("id")], "rank")
    totals = rows.groupBy("stratum").agg(F.count("*").alias("total"))
    ranked = ranked.join(totals, "stratum").withColumn("fraction", (F.col("rank") + 0.5) / F.col("total"))
    ranked = ranked.withColumn("bucket", F.floor(F.col("fraction") * BUCKETS).cast("int")).withColumn("all", F.lit(0))
    # the one group of this numbering has BUCKETS counts, whatever the number of rows
    placed = _positions(ranked, ["all"], [F.col("fraction"), F.col("mix"), F.col("id")], "place_all")
    placed = placed.withColumn("n_rows", rows.agg(F.count("*")).scalar())
    shard = F.expr(f"(place_all * {shards}) div n_rows")
    first = F.expr(f"(shard * n_rows + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).select(
        F.col("id").alias(id_col),
        F.expr("if(stratum = '', null, substring(stratum, 2))").alias(stratum),
        "size",
        "text_crc32",
        "shard",
        (F.col("place_all") - first).alias("slot"),
    )
