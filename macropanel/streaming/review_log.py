"""Continuous ingestion of review attempts into the review log.

Review workers drop each finished attempt (a row in the review-log layout) as a Parquet file into an
incoming folder. A streaming query appends every new file's rows to the log table exactly once, tracked
by its checkpoint, so a stopped review run resumes where it left off; current results are then read
from the log with the same rule the batch jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from macropanel.operators.review import review_results_current
from macropanel.sources.tables import SCHEMAS


def start_review_ingest(
    spark: SparkSession, incoming: str, log_dir: str, checkpoint: str, available_now: bool = False, interval: str = "30 seconds"
) -> StreamingQuery:
    """Start appending new attempt files from ``incoming`` to the log at ``log_dir``."""
    attempts = spark.readStream.schema(SCHEMAS["review_log"]).option("recursiveFileLookup", True).parquet(incoming)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(log_dir)

    writer = attempts.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_results(spark: SparkSession, log_dir: str) -> DataFrame:
    """Latest successful review per meeting over everything ingested so far."""
    return review_results_current(spark.read.schema(SCHEMAS["review_log"]).parquet(log_dir))
