"""Numerical kernels: decomposition, unit-root and causality tests, classifiers and the forecaster."""

import math

import numpy as np

from macropanel.numeric import additive as A
from macropanel.numeric.boosting import coalition_margins, fit_boosted, fit_boosted_many, predict_margin


def test_boosting_learns_a_threshold_rule():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(80, 7))
    y = (X[:, 3] > 0.5).astype(float)
    base, trees = fit_boosted(X, y)
    prob = 1 / (1 + np.exp(-predict_margin(X, base, trees)))
    assert ((prob >= 0.5) == (y == 1)).mean() == 1.0


def test_forecaster_recovers_trend_and_season():
    months = (np.datetime64("2013-01", "M") + np.arange(120)).astype("datetime64[D]")
    sec = months.astype("datetime64[s]").astype(float)
    days = sec / 86400.0
    y = 3 + 0.02 * np.arange(120) + 0.8 * np.sin(2 * np.pi * days / 365.25)
    params = A.fit(sec, y)
    future = (np.datetime64("2023-01", "M") + np.arange(6)).astype("datetime64[D]")
    fsec = future.astype("datetime64[s]").astype(float)
    want = 3 + 0.02 * np.arange(120, 126) + 0.8 * np.sin(2 * np.pi * (fsec / 86400.0) / 365.25)
    got, trend, yearly = A.point_forecast(params, fsec)
    assert np.max(np.abs(got - want)) < 0.1
    lo, hi = A.interval(params, fsec, seed=[1, 0])
    assert np.all(lo <= got) and np.all(got <= hi)
    again = A.interval(params, fsec, seed=[1, 0])
    assert np.array_equal(lo, again[0])


def test_changepoint_rows():
    assert len(A.changepoint_rows(144)) == 25
    assert list(A.changepoint_rows(144)[:3]) == [5, 9, 14]
    assert len(A.changepoint_rows(24)) == 25
    assert math.isclose(A.changepoint_rows(144)[-1], math.floor(0.8 * 144) - 1)


def _coordinate_descent(H, b, l1, sweeps=20000):
    x = np.zeros(len(b))
    for _ in range(sweeps):
        for j in range(len(b)):
            r = b[j] - H[j] @ x + H[j, j] * x[j]
            x[j] = np.sign(r) * max(abs(r) - l1[j], 0.0) / H[j, j]
    return x


def test_feature_sign_matches_coordinate_descent():
    rng = np.random.default_rng(11)
    for trial in range(5):
        Z = rng.normal(size=(40, 12))
        H = Z.T @ Z + np.diag(np.r_[np.zeros(6), np.full(6, 0.5)])
        b = Z.T @ rng.normal(size=40)
        l1 = np.r_[0.0, 0.0, np.full(6, 3.0 + trial), np.zeros(4)]
        want = _coordinate_descent(H, b, l1)
        for start in (np.zeros(12), rng.normal(size=12)):
            got = A._feature_sign(H, b, l1, start)
            assert got is not None
            assert np.max(np.abs(got - want)) < 1e-8
            assert np.array_equal(got[2:8] == 0, np.abs(want[2:8]) < 1e-12)


def test_interval_noise_only_width():
    months = (np.datetime64("2013-01", "M") + np.arange(60)).astype("datetime64[D]")
    sec = months.astype("datetime64[s]").astype(float)
    params = A.fit(sec, 2 + 0.01 * np.arange(60))
    params = {**params, "delta": [0.0] * len(params["delta"]), "sigma_obs": 0.05}
    future = (np.datetime64("2018-01", "M") + np.arange(12)).astype("datetime64[D]")
    fsec = np.concatenate([sec, future.astype("datetime64[s]").astype(float)])
    lo, hi = A.interval(params, fsec, seed=[3, 1], samples=20000)
    want = 2 * 1.6448536 * 0.05 * params["y_scale"]
    assert np.max(np.abs((hi - lo) / want - 1)) < 0.08
    point, _, _ = A.point_forecast(params, fsec)
    assert np.max(np.abs((hi + lo) / 2 - point)) < 0.05 * want


def test_boosted_fits_together_equal_single_ones(monkeypatch):
    rng = np.random.default_rng(3)
    fits = []
    for n in [2, 5, 9, 17, 40, 41, 64, 128, 150, 30]:
        X = np.round(rng.normal(5, 2, (n, 7)), 1)
        X[:, 3] = 2 * X[:, 2]  # features that order the rows alike
        y = (X[:, 0] + X[:, 2] + rng.normal(0, 2, n) > 10).astype(float)
        y[:2] = 0, 1
        fits.append((X, y))
    single, alone = [fit_boosted(*f) for f in fits], []
    monkeypatch.setattr("macropanel.numeric.boosting.fit_boosted", lambda X, y, **_: alone.append(len(y)) or fit_boosted(X, y))
    for (base, trees), (base_many, trees_many) in zip(single, fit_boosted_many(fits), strict=True):
        assert base == base_many and len(trees) == len(trees_many)
        assert all(np.array_equal(a, b) for one, many in zip(trees, trees_many, strict=True) for a, b in zip(one, many, strict=True))
    assert alone == [150]


def test_mixed_rows_share_walks_of_the_trees(monkeypatch):
    rng = np.random.default_rng(6)
    X = np.round(rng.normal(size=(60, 7)), 1)
    base, trees = fit_boosted(X, (X[:, 0] + X[:, 5] > 0.3).astype(float))
    other, taken = np.median(X, axis=0), (np.arange(128)[:, None] >> np.arange(7)) & 1 == 1
    mixed = np.where(taken[None], X[:, None], other).reshape(-1, 7)
    got = coalition_margins(X, other, taken, base, trees)
    assert np.array_equal(got.ravel(), predict_margin(mixed, base, trees))
    walked = []
    monkeypatch.setattr("macropanel.numeric.boosting.np.ones", lambda shape, **_: walked.append(shape) or np.full(shape, True))
    again = coalition_margins(np.repeat(X, 20, axis=0), other, taken, base, trees)
    coalition_margins(X, other, taken, base, trees)
    assert np.array_equal(again, np.repeat(got, 20, axis=0)) and walked[0] == walked[1]
