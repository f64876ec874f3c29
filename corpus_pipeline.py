"""A training corpus from raw documents: quality filter, near duplicates, benchmark leaks, redaction, encoding.

Every stage takes the rows that the one before it kept, as (spark, docs, folder), and all but the last return
them with the columns of ``documents``. The folder holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from macropanel.llm import jobs
from macropanel.llm.decontamination import benchmark_leaks, without_common_items
from macropanel.llm.near_duplicates import near_duplicate_components
from macropanel.llm.personal_data import personal_data_spans, redacted
from macropanel.llm.prefilter import split_by_keys
from macropanel.llm.quality import quality_score
from macropanel.llm.scratch import stored
from macropanel.llm.segmentation import with_encodings
from macropanel.llm.spans import text_key


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly of low quality; null and empty texts stay."""
    score = quality_score(jobs.quality_model(docs, jobs.corpus_table(spark, folder, "labels")))
    return docs.where(score(F.col("text")) >= jobs.GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates: that with the smallest id, null ids coming last.

    Where several texts have that id, the least text hash decides, and of wholly repeated rows one stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_key(F.col("text")).alias("key"))
    groups = near_duplicate_components(docs.select(place.alias("place"), "text"), id_col="place")
    places = groups.groupBy("place").agg(F.count("*").alias("times"), F.first(F.col("place") == F.col("component_id")).alias("head"))
    others = stored(places.where("not head or times > 1"))
    maybe, rest = split_by_keys(docs.withColumn("place", place), others, "place")
    kept, repeated = rest.unionByName(maybe.join(others, "place", "left_anti")), others.where("head")
    if not repeated.isEmpty():
        kept = kept.unionByName(maybe.join(repeated, "place", "left_semi").dropDuplicates(["place"]))
    return kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item, whole or in part.

    Short items that many documents hold are ordinary phrases and no reason to drop one. Null and empty texts stay.
    """
    leaks = benchmark_leaks(spark, jobs.corpus_table(spark, folder, "benchmark"))
    key = text_key(F.col("text"))
    found = without_common_items(docs.select(key.alias("key"), leaks(F.col("text")).alias("leaks")))
    leaked = stored(found.where(F.size("leaks") > 0).select(F.col("key").alias("__key")).distinct())
    maybe, rest = split_by_keys(docs.withColumn("__key", key), leaked, "__key")
    return rest.unionByName(maybe.join(leaked, "__key", "left_anti")).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts and bring their lengths up to date."""
    spans = personal_data_spans(docs.select(text_key(F.col("text")).alias("key"), "text"))
    return redacted(docs, spans).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled subword encodings of every document; null and empty texts have empty ones."""
    return with_encodings(docs, jobs.default_pieces())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next one reads it."""
    docs = jobs.corpus_table(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
