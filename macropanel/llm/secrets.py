"""Secrets in every version of every file, scanning each distinct content once per version of a rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from macropanel.llm.spans import pattern_spans, text_key
from macropanel.plans.panel import read_store

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# what a rule looks for; a rule's version changes with its pattern
RULES = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
MINIMUM_VALUE = 8


def rule_name(rule: str, pattern: str) -> str:
    """A rule with its version, the checksum of its pattern."""
    import zlib

    return f"{rule}@{zlib.crc32(pattern.encode()):08x}"


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan the blobs among ``versions.text`` that the ledger lacks; return the findings and the new ledger rows.

    A blob is a distinct text, addressed by its SHA-256 in ``key``, whatever paths and revisions hold it. The
    ledger has one row per blob and rule version (``key, rule``) that was scanned; pairs it holds are skipped, so
    a changed rule rescans everything with that rule alone. Append both results to their tables and a later scan
    goes on from there. Findings are ``key, rule, kind, start, end`` in code points. Null texts count as empty.
    The least length of an assigned value belongs to ``ASSIGNMENT``; any other pattern states its own limits.
    """
    rules = RULES if rules is None else rules
    names = {rule: rule_name(rule, pattern) for rule, pattern in rules.items()}
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = versions.select(text_key(F.col("text")).alias("key"), text.alias("text")).groupBy("key").agg(F.any_value("text").alias("text"))
    wanted: Column = F.array(*map(F.lit, names.values()))
    if ledger is not None:
        seen = ledger.where(F.col("rule").isin(*names.values())).groupBy("key").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "key", "left")
        wanted = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    blobs = blobs.withColumn("wanted", wanted).where(F.size("wanted") > 0)
    found = pattern_spans(blobs, {names[rule]: pattern for rule, pattern in rules.items()}, None if ledger is None else F.col("wanted"))
    found = found.withColumnRenamed("kind", "rule").withColumn("kind", F.substring_index("rule", "@", 1))
    value = F.regexp_extract("value", ASSIGNMENT, 1)
    found = found.where((F.col("rule") != rule_name("assign", ASSIGNMENT)) | (F.length(value) >= MINIMUM_VALUE))
    return found.select("key", "rule", "kind", "start", "end"), blobs.select("key", F.explode("wanted").alias("rule"))


def scan_into_store(versions: DataFrame, path: str, rules: dict[str, str] | None = None) -> DataFrame:
    """Scan what the store at ``path`` lacks, add it there, and return all findings of the current rules.

    The store has one row per blob and scan: the rule versions applied (the ledger) and what they found. Findings are
    ``key, rule, kind, start, end``; join them by ``key`` to every path that holds the blob. A second run over known texts
    scans nothing, and a changed rule scans with that rule alone. Runs at the same time may scan a blob twice; its
    findings still count once. A run that fails adds nothing. Texts of any length are scanned whole.
    """
    spark, span = versions.sparkSession, "array<struct<rule:string,kind:string,start:bigint,end:bigint>>"
    layout = T.StructType.fromDDL(f"key binary, rules array<string>, spans {span}")
    known = read_store(spark, path, layout)
    found, scanned = scan_unseen(versions, None if known is None else known.select("key", F.explode("rules").alias("rule")), rules)
    spans = found.groupBy("key").agg(F.collect_list(F.struct("rule", "kind", "start", "end")).alias("spans"))
    new = scanned.groupBy("key").agg(F.collect_list("rule").alias("rules")).join(spans, "key", "left")
    new.select("key", "rules", F.coalesce("spans", F.array().cast(span)).alias("spans")).write.mode("append").parquet(path)
    current = [rule_name(rule, pattern) for rule, pattern in (RULES if rules is None else rules).items()]
    every = spark.read.schema(layout).parquet(path).where(F.size("spans") > 0).select("key", F.inline("spans"))
    return every.where(F.col("rule").isin(current)).distinct()
