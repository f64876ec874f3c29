"""Second-order gradient boosting of depth-limited regression trees for a binary target.

Trees are stored as complete binary trees of fixed depth in heap order: internal node ``i`` sends a
row right when ``x[feature[i]] >= threshold[i]``, else left, and children of ``i`` are ``2i+1`` and
``2i+2``. A node that does not split gets an infinite threshold, so rows always go left and reach a
leaf holding its value. This fixed layout lets Spark score a tree with array expressions.
"""

from __future__ import annotations

import numpy as np

TREE_DEPTH = 3


def _best_split(x_sorted, rows_sorted, g, h, G: float, H: float, lam: float, min_child_weight: float):
    """Best (gain, feature, threshold) of one node over all features at once.

    ``rows_sorted[j]`` lists the node's rows in ascending order of feature ``j`` and ``x_sorted[j]`` their
    values; ``G`` and ``H`` are the node's gradient and hessian sums. Ties go to the earlier feature and
    value.
    """
    gs, hs = g[rows_sorted], h[rows_sorted]
    parent = G * G / (H + lam)
    gl = np.cumsum(gs, axis=1)[:, :-1]
    hl = np.cumsum(hs, axis=1)[:, :-1]
    ok = (x_sorted[:, 1:] > x_sorted[:, :-1]) & (hl >= min_child_weight) & ((H - hl) >= min_child_weight)
    gain = 0.5 * (gl * gl / (hl + lam) + (G - gl) ** 2 / (H - hl + lam) - parent)
    gain = np.where(ok, gain, -np.inf)
    best_k = np.argmax(gain, axis=1)
    best_gain = gain[np.arange(len(best_k)), best_k]
    j = int(np.argmax(best_gain))
    if not best_gain[j] > 1e-6:  # smallest gain worth a split
        return 0.0, None, None
    k = int(best_k[j])
    return float(best_gain[j]), j, float((x_sorted[j, k] + x_sorted[j, k + 1]) / 2.0)


def presort(X: np.ndarray):
    """Row order of every feature (stable) and the sorted values, as ``(features, rows)`` arrays."""
    order = np.argsort(X, axis=0, kind="mergesort").T
    return order, np.take_along_axis(X.T, order, axis=1)


def fit_tree(X, g, h, depth: int, lam: float, min_child_weight: float, eta: float, sorted_X=None):
    """One tree of the fixed layout, fitted to gradients ``g`` and hessians ``h``.

    Returns ``(feature, threshold, leaf, value)`` where ``value`` is each row's leaf value. Features are
    sorted once per fit (``sorted_X`` from :func:`presort`); a node takes its rows from that order.
    """
    order, x_all = sorted_X if sorted_X is not None else presort(X)
    n_internal = 2**depth - 1
    feature = np.zeros(n_internal, dtype=np.int32)
    threshold = np.full(n_internal, np.inf)
    leaf = np.zeros(2**depth)
    value = np.zeros(len(g))

    def grow(node: int, member: np.ndarray, level: int):
        G, H = g[member].sum(), h[member].sum()
        weight = -G / (H + lam) * eta
        if level == depth:
            leaf[node - n_internal] = weight
            value[member] = weight
            return
        count = int(member.sum())
        j = None
        if count > 1:
            pick = member[order]
            rows_sorted = order[pick].reshape(order.shape[0], count)
            x_sorted = x_all[pick].reshape(order.shape[0], count)
            gain, j, thr = _best_split(x_sorted, rows_sorted, g, h, G, H, lam, min_child_weight)
        if j is None:
            # no split: every row goes left down to one leaf; fill the whole subtree with the value
            first, last = node, node
            for _ in range(depth - level):
                first, last = 2 * first + 1, 2 * last + 2
            leaf[first - n_internal : last - n_internal + 1] = weight
            value[member] = weight
            return
        feature[node], threshold[node] = j, thr
        right = member & (X[:, j] >= thr)
        grow(2 * node + 1, member & ~right, level + 1)
        grow(2 * node + 2, right, level + 1)

    grow(0, np.ones(len(g), dtype=bool), 0)
    return feature, threshold, leaf, value


def predict_margin(X, base: float, trees) -> np.ndarray:
    out = np.full(len(X), base)
    for feature, threshold, leaf in trees:
        node = np.zeros(len(X), dtype=np.int64)
        depth = int(np.log2(len(leaf)))
        for _ in range(depth):
            go = X[np.arange(len(X)), feature[node]] >= threshold[node]
            node = 2 * node + 1 + go.astype(np.int64)
        out += leaf[node - len(feature)]
    return out


def coalition_margins(X: np.ndarray, other: np.ndarray, taken: np.ndarray, base: float, trees) -> np.ndarray:
    """Margins of mixed rows: line ``i``, column ``s`` has the values of ``X[i]`` where ``taken[s]`` is true, else those of ``other``.

    A tree only sees on which side of its thresholds the values lie. Rows that agree in that share one walk for all
    mixtures, and a row's trees are added in their order, as :func:`predict_margin` does.
    """
    feature, threshold, leaf = (np.array(part) for part in zip(*trees, strict=True))
    n_trees, inner = feature.shape
    sides = (X[:, feature] >= threshold) @ (1 << np.arange(inner))
    kinds, kind = np.unique(sides + (np.arange(n_trees) << inner), return_inverse=True)
    kind, tree = kind.reshape(sides.shape), kinds >> inner
    from_other = other[feature] >= threshold
    reached = [np.ones((len(kinds), len(taken)), dtype=bool)]
    for node in range(inner):
        own = (kinds >> node & 1).astype(bool)[:, None]
        right = taken.T[feature[tree, node]]
        right = (right & own) | (~right & from_other[tree, node][:, None])
        reached += [reached[node] & ~right, reached[node] & right]
    at = sum(i * r for i, r in enumerate(reached[inner:]))
    values = leaf.ravel().take(at + (tree * leaf.shape[1])[:, None])
    out = np.full((len(X), len(taken)), base)
    for i in range(n_trees):
        out += values[kind[:, i]]
    return out


def fit_boosted(X: np.ndarray, y: np.ndarray, n_trees: int = 50, depth: int = TREE_DEPTH, eta: float = 0.1, lam: float = 1.0, min_child_weight: float = 1.0):
    """Logistic-loss boosting; the start margin is the log-odds of the mean. Returns ``(base, trees)``."""
    mean = float(y.mean())
    base = float(np.log(mean / (1.0 - mean)))
    margin = np.full(len(y), base)
    sorted_X = presort(X)
    trees = []
    for _ in range(n_trees):
        p = 1.0 / (1.0 + np.exp(-margin))
        g, h = p - y, p * (1.0 - p)
        feature, threshold, leaf, value = fit_tree(X, g, h, depth, lam, min_child_weight, eta, sorted_X)
        trees.append((feature, threshold, leaf))
        margin = margin + value
    return base, trees


MOST_ROWS = 128
FITS_AT_ONCE = 96


def _node_sums(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Sum of each node's line of ``values``, of which the first ``held`` count and the others are 0.

    Up to ``MOST_ROWS`` values are added in the order in which ``np.sum`` adds an array of just those that count.
    """
    length = values.shape[-1]
    padded = np.zeros((len(held), (length // 8 + 2) * 8), dtype=values.dtype)
    padded[:, :length] = values
    whole = (held - held % 8)[:, None]
    rest = padded[np.arange(len(held))[:, None], whole + np.arange(7)]
    padded[np.arange(padded.shape[1]) >= whole] = 0.0
    r = padded.reshape(len(held), -1, 8).sum(axis=1)
    out = ((r[..., 0] + r[..., 1]) + (r[..., 2] + r[..., 3])) + ((r[..., 4] + r[..., 5]) + (r[..., 6] + r[..., 7]))
    for i in range(7):
        out = out + rest[..., i]
    return out


def _packed(rows: np.ndarray, chosen: np.ndarray, held: np.ndarray, fill) -> np.ndarray:
    """The ``chosen`` entries of each line of ``rows``, ``held`` of them in each of a node's lines, moved to its front."""
    front = np.arange(held.max(initial=0)) < held.reshape(-1, *[1] * (rows.ndim - 1))
    out = np.full((*rows.shape[:-1], front.shape[-1]), fill, dtype=rows.dtype)
    out[np.broadcast_to(front, out.shape)] = rows[chosen]
    return out


def _fit_together(fits: list[tuple[np.ndarray, np.ndarray]], n_trees: int, depth: int, eta: float, lam: float, min_child_weight: float):
    """What :func:`fit_boosted` gives for each of some small fits, all grown level by level in the same arrays.

    A node holds its rows in their own order and in that of every feature, and hands them on to its children in these
    orders. So a level costs as much as the rows of nodes that can still split, however many nodes there are.
    """
    count, rows, features = len(fits), max(len(y) for _, y in fits), fits[0][0].shape[1]
    none = count * rows  # stands where a node has no more rows
    X, y, sizes = np.full((count, rows, features), np.inf), np.zeros((count, rows)), np.array([len(b) for _, b in fits])
    for i, (a, b) in enumerate(fits):
        X[i, : len(b)], y[i, : len(b)] = a, b
    means = [float(b.mean()) for _, b in fits]
    base = np.array([float(np.log(m / (1.0 - m))) for m in means])
    every, real = np.arange(count), np.arange(rows) < sizes[:, None]
    order = np.argsort(X, axis=1, kind="stable").transpose(0, 2, 1)  # rows that only fill up come last
    all_x = np.take_along_axis(X.transpose(0, 2, 1), order, axis=2)
    all_sorted = np.where(real[:, None], order + every[:, None, None] * rows, none)
    all_rows = np.where(real, np.arange(none).reshape(count, rows), none)
    flat_X = np.vstack([X.reshape(none, features), np.full((1, features), np.inf)])
    margin = np.repeat(base[:, None], rows, axis=1)
    trees = []
    for _ in range(n_trees):
        p = 1.0 / (1.0 + np.exp(-margin))
        slopes = np.zeros(none + 1, dtype=complex)  # gradients, with hessians as imaginary parts, so that both are looked up and added up at once
        slopes.real[:none], slopes.imag[:none] = ((p - y) * real).ravel(), (p * (1.0 - p) * real).ravel()
        feature, threshold = np.zeros((count, 2**depth - 1), dtype=np.int32), np.full((count, 2**depth - 1), np.inf)
        leaf, value, side = np.zeros((count, 2**depth)), np.zeros(none + 1), np.zeros(none + 1, dtype=np.int8)
        fit, node, held, own, by_value, x = every, np.zeros(count, dtype=np.int64), sizes, all_rows, all_sorted, all_x
        for level in range(depth + 1):
            sums = _node_sums(slopes.take(own), held)
            G, H = sums.real, sums.imag
            weight = (-G / (H + lam) * eta)[:, None]
            width = 2 ** (depth - level)  # all leaves below have the node's value until it splits
            leaf[fit[:, None], ((node + 1 - 2**level) * width)[:, None] + np.arange(width)] = weight
            value[own] = weight
            if level == depth:
                break
            able = np.flatnonzero((held > 1) & (H > 2 * min_child_weight - 1e-6))  # others are too light for two children
            if level:
                parent, right = able % (len(fit) // 2), able >= len(fit) // 2
                by_value = by_value[parent]
                by_value = _packed(by_value, side.take(by_value) == right[:, None, None], held[able], none)
                x = flat_X.take(by_value * features + np.arange(features)[:, None])
            if not len(able):
                break
            fit, node, held, own, G, H = fit[able], node[able], held[able], own[able], G[able, None, None], H[able, None, None]
            if len(able) < len(by_value):
                by_value, x = by_value[able], x[able]
            sums = np.cumsum(slopes.take(by_value), axis=2)[..., :-1]
            gl, hl = sums.real.copy(), sums.imag.copy()
            ok = (x[..., 1:] > x[..., :-1]) & (x[..., 1:] < np.inf) & (hl >= min_child_weight) & ((H - hl) >= min_child_weight)
            gain = 0.5 * (gl * gl / (hl + lam) + (G - gl) ** 2 / (H - hl + lam) - G * G / (H + lam))
            gain = np.minimum(gain, np.copysign(np.inf, ok - 0.5))  # minus infinity where no split is allowed
            at = np.argmax(gain, axis=2)
            best = np.take_along_axis(gain, at[..., None], axis=2)[..., 0]
            j = np.argmax(best, axis=1)
            worth = np.flatnonzero(best[np.arange(len(j)), j] > 1e-6)
            if not len(worth):
                break
            j, at = j[worth], at[worth, j[worth]]
            middle = (x[worth, j, at] + x[worth, j, at + 1]) / 2.0
            fit, node, held, own, by_value = fit[worth], node[worth], held[worth], own[worth], by_value[worth]
            feature[fit, node], threshold[fit, node] = j, middle
            side[own] = flat_X[own, j[:, None]] >= middle[:, None]
            side[none] = 2
            n_right = np.count_nonzero(side[own] == 1, axis=1)
            fit, node, held = np.tile(fit, 2), np.concatenate([2 * node + 1, 2 * node + 2]), np.concatenate([held - n_right, n_right])
            own = np.concatenate([own, own])
            own = _packed(own, side[own] == np.repeat([0, 1], len(worth))[:, None], held, none)
        margin = margin + value[:none].reshape(count, rows)
        trees.append((feature, threshold, leaf))
    return [(float(base[i]), [(f[i], t[i], v[i]) for f, t, v in trees]) for i in range(count)]


def fit_boosted_many(
    fits: list[tuple[np.ndarray, np.ndarray]], n_trees: int = 50, depth: int = TREE_DEPTH, eta: float = 0.1, lam: float = 1.0, min_child_weight: float = 1.0
) -> list:
    """:func:`fit_boosted` for many pairs ``(X, y)``, with the same results.

    A fit of tens of rows spends its time on calls, not on numbers, so those of up to ``MOST_ROWS`` rows share them, fits
    of similar size together. Larger ones and those with values that aren't finite are fitted one by one.
    """
    settings = {"n_trees": n_trees, "depth": depth, "eta": eta, "lam": lam, "min_child_weight": min_child_weight}
    out: list = [None] * len(fits)
    small = sorted((i for i, (X, y) in enumerate(fits) if len(y) <= MOST_ROWS and np.isfinite(X).all()), key=lambda i: len(fits[i][1]))
    for at in range(0, len(small), FITS_AT_ONCE):
        part = small[at : at + FITS_AT_ONCE]
        for i, model in zip(part, _fit_together([fits[i] for i in part], **settings), strict=True):
            out[i] = model
    return [fit_boosted(*fits[i], **settings) if model is None else model for i, model in enumerate(out)]
