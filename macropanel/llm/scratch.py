"""Intermediate tables in the session's shared checkpoint folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from macropanel.session import ensure_checkpoint_dir


def scratch_path(spark: SparkSession) -> str:
    """The name of a new folder under the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/table-{uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the checkpoint folder and return it read back."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`stored`, but in as many buckets as shuffles have partitions: joins on ``key`` then leave the table where it is."""
    spark = df.sparkSession
    path = scratch_path(spark)
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("path", path).option("compression", "zstd").bucketBy(count, key).format("parquet").saveAsTable(name)
    return spark.table(name)
