"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from macropanel.llm.scratch import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """``text, label`` of up to ``per_class`` documents of each class (0 and 1), chosen by a hash of their id.

    Only ids are sorted to choose them, and that list, at most ``2 * per_class`` long, is what joins the
    documents. Null ids and labels are left out; an id labelled both ways counts as 1.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(id_col).agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64(F.col(id_col), F.lit("sample"))
    chosen = [known.where(F.col("label") == kind).orderBy(order, id_col).limit(per_class) for kind in (0, 1)]
    sample = F.broadcast(reduce(DataFrame.union, chosen))
    rows = docs.select(id_col, F.col("text").alias("text")).join(sample, id_col)
    return stored(rows.dropDuplicates([id_col]).select(F.coalesce("text", F.lit("")).alias("text"), "label"))
