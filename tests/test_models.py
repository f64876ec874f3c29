"""Folds, classifiers, attributions and forecast metrics on small panels built here."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from macropanel.operators import classify as C
from macropanel.operators import forecast as FC
from macropanel.operators.summaries import feature_medians
from macropanel.sources.tables import FEATURES

ROW = "series_id long, path string, row_no int, date date, is_hike int, decision string, " + ", ".join(f"{f} double" for f in FEATURES)


def planted_panel(spark, n_series=3, n=60, seed=11):
    """Complete meeting rows where a hike follows high core inflation (made up for the test)."""
    rng = random.Random(seed)
    rows = []
    for s in range(n_series):
        for i in range(n):
            x = [rng.gauss(4, 2) for _ in FEATURES]
            hike = int(x[3] > 5.5)
            rows.append((s, f"p{s}", i, dt.date(2016, 1, 1) + dt.timedelta(days=45 * i), hike, "hike" if hike else "hold", *x))
    return spark.createDataFrame(rows, ROW)


def test_folds_are_expanding_and_in_time_order(spark):
    rows = planted_panel(spark, n_series=2, n=58)
    folds = C.fold_rows(rows).select("series_id", "row_no", "fold", "role").collect()
    t = 58 // 6
    for f in range(1, 6):
        train = sorted(r.row_no for r in folds if r.series_id == 0 and r.fold == f and r.role == "train")
        test = sorted(r.row_no for r in folds if r.series_id == 0 and r.fold == f and r.role == "test")
        assert train == list(range(58 - (6 - f) * t))
        assert test == list(range(58 - (6 - f) * t, 58 - (5 - f) * t))


def test_models_learn_planted_rule_and_metrics_agree(spark):
    rows = planted_panel(spark)
    folds = C.fold_rows(rows)
    scaled = C.standardize(folds)
    logit = C.logistic_classifier(scaled, C.fit_logistic_folds(scaled))
    boosted = C.boosted_classifier(folds, C.fit_boosted_models(folds.filter(F.col("role") == "train")))
    preds = C.walk_forward_evaluate(logit, boosted)
    metrics = {(r.series_id, r.model, r.fold): r for r in C.fold_metrics(preds).collect()}
    by_key = {}
    for r in preds.collect():
        by_key.setdefault((r.series_id, r.model, r.fold), []).append(r)
    for key, rs in by_key.items():
        tp = sum(1 for r in rs if r.actual == 1 and r.predicted == 1)
        pp = sum(r.predicted for r in rs)
        ap = sum(r.actual for r in rs)
        m = metrics[key]
        assert m.n_test == len(rs) and m.accuracy == sum(r.actual == r.predicted for r in rs) / len(rs)
        assert m.precision == (tp / pp if pp else 0.0) and m.recall == (tp / ap if ap else 0.0)
    acc = np.mean([r.actual == r.predicted for rs in by_key.values() for r in rs])
    assert acc > 0.8


def rolling_by_horizon(hs, xs, share=0.1):
    """Direct loop: mean over the w rows ending at each horizon's last row, the first horizon weighted in part."""
    order = sorted(set(hs))
    sums = {h: sum(x for hh, x in zip(hs, xs) if hh == h) for h in order}
    counts = {h: sum(1 for hh in hs if hh == h) for h in order}
    w = max(1, int(share * len(hs)))
    out = {}
    for j, h in enumerate(order):
        need, total, i = w, 0.0, j
        while i >= 0 and need > 0:
            take = min(need, counts[order[i]])
            total += take * sums[order[i]] / counts[order[i]]
            need -= take
            i -= 1
        if need == 0:
            out[h] = total / w
    return out


def test_horizon_metrics_match_direct_loop(spark):
    rng = random.Random(5)
    rows = []
    for c in range(9):
        cutoff = dt.date(2020, 1, 1) + dt.timedelta(days=180 * c)
        for k in range(6):
            ds = cutoff + dt.timedelta(days=rng.randint(1, 180))
            y = rng.uniform(1, 5)
            yhat = y + rng.gauss(0, 1)
            rows.append((7, cutoff, ds, y, yhat, yhat - rng.uniform(0, 2), yhat + rng.uniform(0, 2)))
    bt = spark.createDataFrame(rows, "series_id long, cutoff date, ds date, y double, yhat double, yhat_lower double, yhat_upper double")
    got = {r.horizon_days: (r.mape, r.coverage) for r in FC.horizon_metrics(bt).collect()}
    hs = [(r[2] - r[1]).days for r in rows]
    mape = rolling_by_horizon(hs, [abs(r[3] - r[4]) / abs(r[3]) for r in rows])
    cov = rolling_by_horizon(hs, [float(r[5] <= r[3] <= r[6]) for r in rows])
    assert set(got) == set(mape)
    for h in got:
        assert abs(got[h][0] - mape[h]) < 1e-9 and abs(got[h][1] - cov[h]) < 1e-9


def test_backtest_cutoffs(spark):
    days = [dt.date(2013, 1, 1) + dt.timedelta(days=30 * i) for i in range(130)]
    data = spark.createDataFrame([(1, d, 1.0) for d in days], "series_id long, ds date, y double")
    cut = sorted(r.cutoff for r in FC.backtest_cutoffs(data).collect())
    last, first = days[-1], days[0]
    want = [last - dt.timedelta(days=180 * (i + 1)) for i in range(100) if (last - dt.timedelta(days=180 * (i + 1)) - first).days >= 2555]
    assert cut == sorted(want)


def test_costly_work_is_spread_after_a_grouping_by_the_same_key(spark):
    from macropanel.session import compute_partitions, spread_evenly

    grouped = spark.range(1000).withColumnRenamed("id", "series_id").groupBy("series_id").count()
    used = spread_evenly(grouped, "series_id").select(F.spark_partition_id()).distinct().count()
    assert used == compute_partitions(spark)
