"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # with the UI off, finished jobs and queries are kept only for listeners; keep few of them
    "spark.sql.ui.retainedExecutions": "100",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "macropanel", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the settings the operators assume: UTC dates, AQE on, Arrow on, no UI.

    ``conf`` adds or overrides settings, such as ``spark.driver.memory`` for a local run. Without
    ``shuffle_partitions`` Spark's own or the cluster's setting holds; a small local run is faster with few.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without the setting (a laptop or a test) takes a private temporary folder; on
    a cluster a machine-local folder would scatter checkpoints over executors' disks, so the setting is
    required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder all executors share")
        configured = tempfile.mkdtemp(prefix="macropanel-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers by adding it to the session as a zip once.

    Grouped fits run library functions inside Python workers; on a cluster where the package is not
    installed on every node, this is what lets them import it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="macropanel-py-"), "macropanel.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("macropanel", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy grouped Python work: enough to use every core twice over.

    Small inputs would otherwise be coalesced by adaptive execution into a few partitions, leaving
    most cores idle while each group runs a numerical fit.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism * 2, configured)


def spread_evenly(df, *keys: str):
    """Deal rows by ``keys`` into :func:`compute_partitions` parts that stay as they are.

    Partitioned by the keys themselves, rows that a join has already dealt by them would not move again, and adaptive
    execution would then merge their small partitions, leaving costly work to a task or two.
    """
    from pyspark.sql import functions as F

    return df.repartition(compute_partitions(df.sparkSession), F.xxhash64(*keys))


def spread_by(df, *keys: str):
    """Hash-partition ``df`` on ``keys`` into :func:`compute_partitions` parts before a grouped Python task.

    The grouping that follows needs exactly this distribution, so no second shuffle is added.
    """
    return df.repartition(compute_partitions(df.sparkSession), *keys)
