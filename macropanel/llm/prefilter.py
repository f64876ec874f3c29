"""Joins of large texts with few keys, without moving the texts that have none of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from macropanel.llm.scratch import stored

WORD_BITS = 20


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be among ``keys``, and those whose key surely is not.

    A Bloom filter decides, in native expressions: 2^26 bits in at most 2^20 rows, which is what gets broadcast, however
    many keys there are. Only the first part needs an exact join. The more keys, the more of the others are in it.
    """
    word = F.shiftrightunsigned(F.xxhash64(key), 64 - WORD_BITS).alias("__word")
    bit = F.expr(f"shiftleft(1L, cast(xxhash64(`{key}`) & 63 as int))").alias("__bit")
    bits = stored(keys.select(word, bit).groupBy("__word").agg(F.bit_or("__bit").alias("__bits")))
    marked = rows.select("*", word, bit).join(F.broadcast(bits), "__word", "left")
    hit = F.coalesce(F.col("__bits").bitwiseAND(F.col("__bit")) != 0, F.lit(False))
    return marked.where(hit).select(rows.columns), marked.where(~hit).select(rows.columns)
