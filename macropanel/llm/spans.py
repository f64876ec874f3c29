"""Places of pattern matches in texts, found and located with built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

CONTEXT = 24


def text_key(text: Column) -> Column:
    """The content address of a text: its SHA-256. A null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def pattern_spans(texts: DataFrame, patterns: dict[str, str], only: Column | None = None) -> DataFrame:
    """All matches of ``patterns`` (by kind) in ``texts.text``, as rows of ``key, kind, start, end, value``.

    Places count code points from 0, ends excluded; ``before`` and ``after`` hold up to ``CONTEXT`` characters
    around a match. A text is cut at its matches, and the running lengths of the pieces give the places, so the
    work is linear in the text however many matches it has. Rows with equal ``key`` must have equal texts and
    count once. ``only``, an array of kinds per row, limits what is looked for.
    """

    def cut(kind: str, pattern: str) -> Column:
        wanted = F.col("text").rlike(pattern)
        if only is not None:
            wanted = F.array_contains(only, kind) & wanted
        pieces = F.arrays_zip(
            F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value")
        )
        return F.struct(F.lit(kind).alias("kind"), F.when(wanted, pieces).alias("pieces"))

    cuts = texts.select("key", F.inline(F.array(*(cut(k, p) for k, p in patterns.items()))))
    pieces = cuts.where("pieces is not null").select("key", "kind", F.posexplode("pieces").alias("at", "piece"))
    pieces = pieces.select(
        "key", "kind", "at", F.col("piece.value").alias("value"), F.length("piece.gap").cast("long").alias("skipped"),
        F.right("piece.gap", F.lit(CONTEXT)).alias("before"), F.left("piece.gap", F.lit(CONTEXT)).alias("lead"),
    ).dropDuplicates(["key", "kind", "at"])
    order = Window.partitionBy("key", "kind").orderBy("at")
    size = F.length("value").cast("long")
    end = F.sum(F.col("skipped") + F.coalesce(size, F.lit(0))).over(order)
    found = pieces.select(
        "key", "kind", (end - size).alias("start"), end.alias("end"), "value", "before", F.lead("lead").over(order).alias("after")
    )
    return found.where("value is not null")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of an array of spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_by_text(spans: DataFrame, order: list[str], kinds: list[str]) -> DataFrame:
    """One row per ``key``: ``base`` and ``spans`` (all) as sorted arrays, and the number of base spans of each kind.

    ``spans`` has a flag ``is_base``; ``order`` names what to sort by, where ``rank`` is the kind's place in ``kinds``.
    """
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    entry = F.struct(*(rank.alias("rank") if c == "rank" else F.col(c) for c in order), "end", "kind", "is_base")
    every = F.sort_array(F.collect_list(entry))
    counts = [F.count_if((F.col("kind") == k) & F.col("is_base")).alias(f"n_{k}") for k in kinds]
    found = spans.groupBy("key").agg(every.alias("spans"), *counts)
    return found.withColumn("base", F.filter("spans", lambda s: s["is_base"]))


def digest_columns(kinds: list[str]) -> list[Column]:
    """Counts per kind, the SHA-256 of the listed base spans, and the list of all spans; texts without any included."""
    none = F.lit("")
    return [
        *(F.coalesce(F.col(f"n_{k}"), F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(F.coalesce(listed(F.col("base")), none).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(listed(F.col("spans")), none).alias("spans"),
    ]
