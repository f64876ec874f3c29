"""Jobs over a folder's ``documents``: each applies one corpus operator to the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from macropanel.llm.collocations import collocations
from macropanel.llm.decontamination import benchmark_leaks, without_common_items
from macropanel.llm.near_duplicates import near_duplicate_components
from macropanel.llm.personal_data import KINDS, personal_data_spans
from macropanel.llm.quality import Neighbourhood, fit_quality, quality_score
from macropanel.llm.repeats import remove_repeats
from macropanel.llm.scratch import scratch_path
from macropanel.llm.secrets import RULES, scan_into_store
from macropanel.llm.segmentation import Pieces, load_pieces, with_encodings
from macropanel.llm.sharding import stratified_shards
from macropanel.llm.spans import digest_columns, spans_by_text, text_key
from macropanel.llm.token_files import read_token_files, token_summary, write_token_files
from macropanel.llm.toxicity import fit_toxicity, toxic_passages
from macropanel.llm.weighted_fingerprints import edit_sensitivity
from macropanel.plans.panel import Panel
from macropanel.session import ship_package

SHARDS = 16
GOOD, TOXIC = 0.7, 0.5


def corpus_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A table of the folder; the package goes along to the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_model(docs: DataFrame, labels: DataFrame) -> Neighbourhood:
    """The quality model of the labelled documents outside the held-out fold 2 of 4."""
    return fit_quality(docs, labels.where(id_fold(4) != 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of fold 2 of 4 are held out."""
    docs, labels = corpus_table(spark, folder), corpus_table(spark, folder, "labels")
    score = quality_score(quality_model(docs, labels))
    scored = docs.select("doc_id", (id_fold(4) == 2).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its significant passages; labels of fold 0 of 5 are held out."""
    docs, labels = corpus_table(spark, folder), corpus_table(spark, folder, "labels")
    held_out = id_fold(5) == 0
    find = toxic_passages(spark, fit_toxicity(docs, labels.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), find(F.col("text")).alias("found"))
    predicted = (F.col("found.score") >= TOXIC).cast("int").alias("predicted")
    return found.select("doc_id", "held_out", "found.score", predicted, "found.passages")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, each with the corpus's mixture of sources."""
    placed = stratified_shards(corpus_table(spark, folder), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard"), F.col("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id among its near duplicates."""
    found = near_duplicate_components(corpus_table(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document repeats, whole or in part, and whether there are any."""
    find = benchmark_leaks(spark, corpus_table(spark, folder, "benchmark"))
    found = without_common_items(corpus_table(spark, folder).select("doc_id", find(F.col("text")).alias("leaks")))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")


def secret_spans(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the places, and the places.

    Texts that an earlier run over the folder has scanned are not scanned again.
    """
    docs = corpus_table(spark, folder)
    found = scan_into_store(docs, store or Panel(spark, folder).store_dir("secret_scans"))
    kinds = [*RULES]
    by_text = spans_by_text(found.withColumn("is_base", F.lit(True)), ["start", "rank"], kinds)
    paths = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return paths.join(by_text, "key", "left").select("doc_id", *digest_columns(kinds))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the places, and the places."""
    docs = corpus_table(spark, folder)
    key = text_key(F.col("text")).alias("key")
    by_text = spans_by_text(personal_data_spans(docs.select(key, "text")), ["rank", "start"], KINDS)
    return docs.select("doc_id", key).join(by_text, "key", "left").select("doc_id", *digest_columns(KINDS))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how it answers to an edit and to the next document."""
    return edit_sensitivity(corpus_table(spark, folder))


def default_pieces() -> Pieces:
    """The vocabulary ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sampled_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled subword encodings of every document, and whether decoding the first gives the text back."""
    return with_encodings(corpus_table(spark, folder), default_pieces())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes and more that earlier documents have."""
    return remove_repeats(corpus_table(spark, folder))

def token_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as one sequence of token ids in compressed files, read back: each document's place and checksum."""
    path = scratch_path(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_files(corpus_table(spark, folder), file.read(), path)
    return token_summary(read_token_files(spark, path))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(corpus_table(spark, folder))
