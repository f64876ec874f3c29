"""Additive forecaster: piecewise-linear trend plus yearly Fourier terms, fitted at the posterior mode.

Model (Taylor and Letham, 2018, linear growth): with ``y`` divided by its largest absolute value and
time scaled to [0, 1],

    y_t = k t + m + sum_j delta_j max(t - s_j, 0) + X_t beta + noise,  noise ~ N(0, sigma^2)

with priors k, m ~ N(0, 5), delta ~ Laplace(0, 0.05), beta ~ N(0, 10), sigma ~ half-N(0, 0.5).
The mode is found by alternating an exact solve for the coefficients at fixed sigma (a convex
lasso-ridge problem: feature-sign search from the previous solution, proximal gradient as fallback)
with the closed-form sigma update.
"""

from __future__ import annotations

from itertools import count

import numpy as np

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
YEARLY_ORDER = 10
YEARLY_PERIOD = 365.25
SEASONALITY_PRIOR = 10.0
TREND_PRIOR = 5.0
SIGMA_PRIOR = 0.5
INTERVAL_WIDTH = 0.9
N_SAMPLES = 1000
DAY = 86400.0


def changepoint_rows(n: int, count: int = N_CHANGEPOINTS, share: float = CHANGEPOINT_RANGE) -> np.ndarray:
    """Row positions of the changepoints: ``round(linspace(0, floor(share * n) - 1, count + 1))[1:]``."""
    hist = int(np.floor(n * share))
    return np.round(np.linspace(0, hist - 1, count + 1)).astype(int)[1:]


def fourier(seconds: np.ndarray, order: int = YEARLY_ORDER, period: float = YEARLY_PERIOD) -> np.ndarray:
    """Sine and cosine pairs of days since 1970-01-01: sin1, cos1, sin2, cos2, ..."""
    days = seconds / DAY
    cols = []
    for i in range(1, order + 1):
        x = 2.0 * np.pi * i * days / period
        cols += [np.sin(x), np.cos(x)]
    return np.column_stack(cols)


def _design(t, s, X):
    hinge = np.maximum(t[:, None] - s[None, :], 0.0)
    return np.column_stack([t, np.ones_like(t), hinge, X])


def objective(params: dict, r: np.ndarray) -> float:
    """Negative log posterior (up to a constant) of scaled data that differ from the fitted values by ``r``."""
    s = params["sigma_obs"]
    return float(
        len(r) * np.log(s) + r @ r / (2 * s * s) + (params["k"] ** 2 + params["m"] ** 2) / (2 * TREND_PRIOR**2)
        + np.abs(params["delta"]).sum() / CHANGEPOINT_PRIOR + (np.asarray(params["beta"]) ** 2).sum() / (2 * SEASONALITY_PRIOR**2)
        + s * s / (2 * SIGMA_PRIOR**2)
    )


def _polish(H, b, l1, x):
    """Exact solution on the support and signs suggested by ``x``, if it satisfies the optimality conditions."""
    active = (x != 0) | (l1 == 0)
    sign = np.sign(x)
    for _ in range(len(x)):
        idx = np.where(active)[0]
        sol = np.linalg.solve(H[np.ix_(idx, idx)], b[idx] - l1[idx] * sign[idx])
        penalised = l1[idx] > 0
        if np.any(penalised & (np.sign(sol) != sign[idx])):
            return None
        full = np.zeros_like(x)
        full[idx] = sol
        excess = np.where(active, -np.inf, np.abs(H @ full - b) - l1)
        j = int(np.argmax(excess))
        if excess[j] <= 1e-12:
            return full
        active[j] = True
        sign[j] = -np.sign((H @ full - b)[j])
    return None


def _feature_sign(H, b, l1, x, tol=1e-12):
    """Feature-sign search (Lee et al., 2007) for the same problem, warm-started at ``x``.

    Each step solves the problem on the current support and signs exactly, then moves to the best point
    on the way there where a coefficient reaches zero, so the objective never rises; zero coefficients
    that break the optimality conditions join the support one at a time. Returns ``None`` if it has not
    met the optimality conditions within its step budget.
    """
    x = np.asarray(x, dtype=float).copy()
    free = l1 == 0
    sign = np.where(free, 0.0, np.sign(x))
    joined = np.zeros(len(x), dtype=bool)

    def value(v):
        return 0.5 * v @ H @ v - b @ v + np.abs(l1 * v).sum()

    settled = False
    for _ in range(10 * len(x)):
        if settled:
            g = H @ x - b
            excess = np.where(free | (x != 0), -np.inf, np.abs(g) - l1)
            j = int(np.argmax(excess))
            if excess[j] <= tol:
                return x
            joined[j], sign[j] = True, -np.sign(g[j])
        idx = np.where(free | (x != 0) | joined)[0]
        cur = x[idx]
        step = np.linalg.solve(H[np.ix_(idx, idx)], b[idx] - l1[idx] * sign[idx]) - cur
        target = cur + step
        crossing = ~free[idx] & (cur != 0) & (np.sign(target) != np.sign(cur))
        stops = [(1.0, None)] + [(-cur[i] / step[i], i) for i in np.where(crossing)[0] if 0 < -cur[i] / step[i] < 1]
        best, best_val, best_stop = None, np.inf, None
        for a, i in stops:
            v = x.copy()
            v[idx] = cur + a * step
            if i is not None:
                v[idx[i]] = 0.0
            val = value(v)
            if val < best_val:
                best, best_val, best_stop = v, val, i
        x = best
        joined[:] = False
        new_sign = np.where(free, 0.0, np.sign(x))
        settled = best_stop is None and np.array_equal(new_sign[idx], sign[idx])
        sign = new_sign
    return None


def _solve_coefficients(G, b, ridge, l1, theta, tol=1e-10, polish_every=25):
    """Minimise ``0.5 th'Hth - b'th + sum l1 |th|`` with ``H = G + diag(ridge)``.

    Accelerated proximal gradient (with restarts) finds the support; every ``polish_every`` steps the
    exact solution on that support is tried and returned once it meets the optimality conditions.
    """
    H = G + np.diag(ridge)
    exact = _feature_sign(H, b, l1, theta)
    if exact is not None:
        return exact
    L = float(np.linalg.eigvalsh(H).max())

    def value(v):
        return 0.5 * v @ H @ v - b @ v + np.abs(l1 * v).sum()

    x, z, tk = theta.copy(), theta.copy(), 1.0
    prev = np.inf
    for it in count(1):
        u = z - (H @ z - b) / L
        x_new = np.sign(u) * np.maximum(np.abs(u) - l1 / L, 0.0)
        val = value(x_new)
        if val > prev:
            if tk == 1.0:  # not even a plain step gets lower
                return x
            z, tk = x.copy(), 1.0
            continue
        t_new = (1 + np.sqrt(1 + 4 * tk * tk)) / 2
        z = x_new + (tk - 1) / t_new * (x_new - x)
        done = np.max(np.abs(x_new - x)) < tol
        x, tk, prev = x_new, t_new, val
        if done or it % polish_every == 0:
            exact = _polish(H, b, l1, x)
            if exact is not None and value(exact) <= val + 1e-12:
                return exact
            if done:
                return x


# Noise, as a share of the largest value, that even a perfectly fitted series keeps.
LEAST_SIGMA = 1e-3


def fit(seconds: np.ndarray, values: np.ndarray) -> dict:
    """Fit one series given its dates (seconds since epoch, ascending) and values."""
    seconds = np.asarray(seconds, dtype=float)
    values = np.asarray(values, dtype=float)
    n = len(values)
    start, t_scale = float(seconds[0]), float(seconds[-1] - seconds[0]) or 1.0
    y_scale = float(np.abs(values).max()) or 1.0
    t = (seconds - start) / t_scale
    y = values / y_scale
    s = t[changepoint_rows(n)]
    X = fourier(seconds)
    Z = _design(t, s, X)
    p = Z.shape[1]
    n_cp = len(s)
    G, zy = Z.T @ Z, Z.T @ y
    k0 = (y[-1] - y[0]) / (t[-1] - t[0]) if t[-1] > t[0] else 0.0
    theta = np.zeros(p)
    theta[0], theta[1] = k0, y[0] - k0 * t[0]
    sigma = 1.0
    prior_var = np.concatenate([[TREND_PRIOR**2] * 2, np.full(n_cp, np.inf), np.full(X.shape[1], SEASONALITY_PRIOR**2)])
    last, gain = np.inf, np.inf
    while last == np.inf or gain > 1e-10 * max(1.0, abs(last)):  # no step raises the objective, which is bounded below
        s2 = sigma * sigma
        ridge = np.where(np.isinf(prior_var), 0.0, s2 / prior_var)
        l1 = np.concatenate([[0.0, 0.0], np.full(n_cp, s2 / CHANGEPOINT_PRIOR), np.zeros(X.shape[1])])
        theta = _solve_coefficients(G, zy, ridge, l1, theta)
        r = y - Z @ theta
        rss = float(r @ r)
        a = 1.0 / SIGMA_PRIOR**2
        sigma = max(float(np.sqrt((-n + np.sqrt(n * n + 4 * a * rss)) / (2 * a))), LEAST_SIGMA)
        params = _pack(start, t_scale, y_scale, theta, sigma, s, n_cp)
        value = objective(params, r)
        gain, last = last - value, value
    params["n_obs"] = n
    return params


def _pack(start, t_scale, y_scale, theta, sigma, s, n_cp):
    return {
        "start": start, "t_scale": t_scale, "y_scale": y_scale, "k": float(theta[0]), "m": float(theta[1]),
        "sigma_obs": sigma, "changepoints_t": s.tolist(), "delta": theta[2 : 2 + n_cp].tolist(), "beta": theta[2 + n_cp :].tolist(),
    }


def piecewise_trend(t, k, m, changepoints, deltas):
    return k * t + m + (np.maximum(t[:, None] - np.asarray(changepoints)[None, :], 0.0) * np.asarray(deltas)[None, :]).sum(axis=1)


def point_forecast(params: dict, seconds: np.ndarray):
    """``(yhat, trend, yearly)`` in data units at the given dates."""
    t = (seconds - params["start"]) / params["t_scale"]
    trend = piecewise_trend(t, params["k"], params["m"], params["changepoints_t"], params["delta"]) * params["y_scale"]
    yearly = fourier(seconds) @ np.asarray(params["beta"]) * params["y_scale"]
    return trend + yearly, trend, yearly


def interval(params: dict, seconds: np.ndarray, seed, samples: int = N_SAMPLES, width: float = INTERVAL_WIDTH):
    """Lower and upper quantiles of simulated paths: future slope changes plus observation noise.

    New changepoints arrive after the history at the historical rate with Laplace sizes of the mean
    absolute fitted change; the draws are seeded so reruns repeat.
    """
    rng = np.random.default_rng(seed)
    t = (seconds - params["start"]) / params["t_scale"]
    T = float(t.max())
    cps = np.asarray(params["changepoints_t"], dtype=float)
    deltas = np.asarray(params["delta"], dtype=float)
    base = piecewise_trend(t, params["k"], params["m"], cps, deltas)
    yearly = fourier(seconds) @ np.asarray(params["beta"])
    scale = float(np.mean(np.abs(deltas))) + 1e-8
    trend = np.broadcast_to(base, (samples, len(t))).copy()
    if T > 1:
        # all paths' new changepoints at once; each row of ``change`` is one changepoint's effect
        counts = rng.poisson(len(cps) * (T - 1), samples)
        owner = np.repeat(np.arange(samples), counts)
        new_t = 1 + rng.random(owner.size) * (T - 1)
        new_d = rng.laplace(0.0, scale, owner.size)
        ahead = np.where(t > 1)[0]  # a new changepoint only moves dates after the history
        change = np.maximum(t[None, ahead] - new_t[:, None], 0.0) * new_d[:, None]
        hit = np.where(counts > 0)[0]
        if hit.size:
            starts = np.cumsum(counts)[hit] - counts[hit]
            trend[np.ix_(hit, ahead)] += np.add.reduceat(change, starts, axis=0)
    noise = np.empty((samples, len(t)))
    for part in (t > 1, t <= 1):  # the future first, so that it doesn't depend on how much history is asked for
        noise[:, part] = rng.normal(0.0, params["sigma_obs"], (samples, int(part.sum())))
    sims = (trend + yearly + noise) * params["y_scale"]
    lo = 100 * (1 - width) / 2
    return np.percentile(sims, lo, axis=0), np.percentile(sims, 100 - lo, axis=0)
