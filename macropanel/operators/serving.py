"""Scoring requests and what-if scenarios with the saved classifier, and the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.classify import boosted_probability, feature_vector
from macropanel.operators.indices import YOY
from macropanel.sources.tables import FEATURES

SCORE_COLUMNS = ["request_id", "series_id", "prediction", "hike_probability", "reliability_note", "mean_f1"]


def distinct_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Requests of one kind with resubmitted whole rows counted once."""
    return requests.filter(F.col("kind") == kind).dropDuplicates()


def scenario_features(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """What-if rows: a scenario's values, the series' latest figures where it gives none.

    Lags and the 3-meeting mean default to the latest core YoY.
    """
    scen = distinct_requests(requests, "scenario")
    defaults = snapshot.select(
        "series_id", *[F.col(c).alias(f"_d_{c}") for c in YOY],
        *[F.col("cpi_core_yoy").alias(f"_d_{c}") for c in ["core_lag1", "core_lag2", "core_3m_avg"]],
    )
    joined = scen.join(defaults, "series_id", "left")
    return joined.select("request_id", "series_id", *[F.coalesce(F.col(c), F.col(f"_d_{c}")).alias(c) for c in FEATURES])


def score_rows(rows: DataFrame, models: DataFrame, card: DataFrame):
    """Score feature rows with each series' model; returns ``(scored, rejects)``.

    A row missing a feature or whose series has no classifier with a reliability card is rejected with a
    reason; absurd but present values are scored as given.
    """
    missing = F.exists(feature_vector(), lambda x: x.isNull())
    notes = card.select("series_id", "reliability_note", "mean_f1")
    served = models.drop("fold").join(notes, "series_id").withColumn("_model", F.lit(True))
    # models and notes are one row per series; the requests, of which one series may have most, are joined once
    checked = rows.join(served, "series_id", "left").withColumn(
        "reason", F.when(missing, "missing_feature").when(F.col("_model").isNull(), "no_model")
    )
    rejects = checked.filter(F.col("reason").isNotNull()).select(*rows.columns, "reason")
    prob = boosted_probability(feature_vector())
    scored = checked.filter(F.col("reason").isNull()).withColumn("_p", prob).select(
        "request_id", "series_id", F.when(F.col("_p") >= 0.5, "hike").otherwise("no_hike").alias("prediction"),
        F.bround("_p", 4).alias("hike_probability"), "reliability_note", "mean_f1",
    )
    return scored, rejects
