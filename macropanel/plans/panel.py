"""The prepared panel of a folder of input tables, built once per session and shared by every job.

The monthly index and the meeting features are small next to the raw sheets (one row per series and
month or meeting), so they are persisted after the first use. Fitted models and other expensive
results are checkpointed into the session's checkpoint folder instead, which cuts their lineage and
survives the loss of an executor.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import cached_property

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macropanel.operators import features as feat
from macropanel.operators import indices, sheets
from macropanel.session import ensure_checkpoint_dir, ship_package
from macropanel.sources.tables import read_table

_PANELS: dict[tuple[str, str], "Panel"] = {}


class Panel:
    """Raw tables and derived frames of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._memo: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def keep(self, name: str, build, reliable: bool = False) -> DataFrame:
        """Build a frame once; persist it, or checkpoint it when it is costly to recompute."""
        if name not in self._memo:
            df = build()
            if reliable:
                ensure_checkpoint_dir(self.spark)
                # cached first, so writing the checkpoint reads the computed rows instead of recomputing them
                cached = df.persist(StorageLevel.MEMORY_AND_DISK)
                df = cached.checkpoint(eager=True)
                cached.unpersist()
            else:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._memo[name] = df
        return self._memo[name]

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("series_catalog")

    @property
    def observations(self) -> DataFrame:
        return self.keep("observations", lambda: sheets.index_observations(self.table("index_sheet_cells")))

    @property
    def months(self) -> DataFrame:
        return self.keep("months", lambda: indices.component_months(self.observations))

    @property
    def monthly(self) -> DataFrame:
        return self.keep("monthly", lambda: indices.index_monthly(self.observations, self.catalog))

    @property
    def events(self) -> DataFrame:
        return self.keep("events", lambda: sheets.decision_events(self.table("decision_sheet_cells")))

    @property
    def features(self) -> DataFrame:
        return self.keep("features", lambda: feat.event_features(self.events, self.monthly))

    @property
    def complete(self) -> DataFrame:
        return feat.complete_cases(self.features)

    @property
    def rate_panel(self) -> DataFrame:
        return self.keep("rate_panel", lambda: feat.asof_rate(self.monthly, self.events))

    def output_dir(self, job: str) -> str:
        """A fresh folder for this run's result tables of ``job``."""
        return f"{output_root(self.spark)}/{job}/run-{uuid.uuid4().hex[:12]}"

    def store_dir(self, name: str) -> str:
        """A stable, append-only store shared by the runs over this input folder (models, corpus, run logs)."""
        dataset = f"{self.folder.rsplit('/', 1)[-1]}-{zlib.crc32(_absolute(self.folder).encode()):08x}"
        return f"{output_root(self.spark)}/store/{dataset}/{name}"


def read_store(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """A store written by earlier runs, or None before the first one. A store that can't be read raises."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _absolute(folder: str) -> str:
    return folder if "://" in folder else os.path.abspath(folder)


def output_root(spark: SparkSession) -> str:
    """Where jobs write: ``macropanel.output.dir`` if set, else a folder in the SQL warehouse."""
    root = spark.conf.get("macropanel.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/macropanel"
    return root.rstrip("/")


def panel(spark: SparkSession, folder: str, refresh: bool = False) -> Panel:
    """The shared :class:`Panel` of ``folder`` for this session; ``refresh`` reads a folder that has changed anew."""
    key = (spark.sparkContext.applicationId, _absolute(folder))
    if refresh or key not in _PANELS:
        ship_package(spark)
        _PANELS[key] = Panel(spark, folder)
    return _PANELS[key]
