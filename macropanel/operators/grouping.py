"""Run a pandas function on every group of a DataFrame, many small groups per Arrow batch.

``groupBy().applyInPandas`` hands each group to Python separately, which costs tens of milliseconds per
group; with thousands of series (each a fit of a few milliseconds) that overhead dominates. Here rows
are hash-partitioned on the keys and sorted within each partition, so a group's rows are contiguous;
``mapInPandas`` then streams ordinary Arrow batches and the groups are cut out in pandas. A group that
spans two batches is carried over, so every group is seen whole, exactly once. As with any grouped
map, one group must fit in a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from macropanel.session import spread_evenly


def map_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each group of ``df`` by ``keys``; ``fn`` returns rows matching ``schema``."""

    def each(groups: list[pd.DataFrame]) -> pd.DataFrame | None:
        out = [o for o in map(fn, groups) if o is not None and len(o)]
        return pd.concat(out, ignore_index=True) if out else None

    return map_many_groups(df, keys, each, schema)


def map_many_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[list[pd.DataFrame]], pd.DataFrame | None], schema: str) -> DataFrame:
    """Like :func:`map_groups`, but ``fn`` gets the groups of an Arrow batch together, as a list, and may share work."""
    keys = list(keys)
    ordered = spread_evenly(df, *keys).sortWithinPartitions(*keys)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf.iloc[-1]
            tail = pd.Series(True, index=pdf.index)
            for k in keys:
                tail &= pdf[k] == last[k]
            carry = pdf[tail]
            done = pdf[~tail]
            if len(done):
                out = fn([g for _, g in done.groupby(keys, sort=False)])
                if out is not None and len(out):
                    yield out
        if carry is not None and len(carry):
            out = fn([carry])
            if out is not None and len(out):
                yield out

    return ordered.mapInPandas(run, schema)
