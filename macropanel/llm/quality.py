"""Document quality by the votes of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from macropanel.llm.samples import labelled_sample
from macropanel.llm.text_arrays import SPACE, mixed, rows_of, span_hashes, text_slices, word_bounds

TERMS = 2048
NO_TEXT = 1.0  # score of a text without any byte pair: nothing speaks against it
REPEATS = 32


@dataclass(frozen=True)
class Neighbourhood:
    """Term weights, the projection to latent vectors, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows of damped counts: byte pairs hashed to ``TERMS`` columns, and how often words repeat a recent one."""
    n = len(offsets) - 1
    pairs = data[:-1].astype(np.uint64) << np.uint64(8) | data[1:] if len(data) else np.empty(0, np.uint64)
    row = np.repeat(np.arange(n), np.diff(offsets))
    within = row[:-1] == row[1:]
    columns = (mixed(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(TERMS)).astype(np.int64)
    cell = row[:-1][within] * TERMS + columns[pairs[within].astype(np.int64)]
    counts = np.log1p(np.bincount(cell, minlength=n * TERMS).reshape(n, TERMS)).astype(np.float32)

    owner, starts, ends = word_bounds(data, offsets, ~SPACE)
    words = span_hashes(data, starts, ends)
    again = np.zeros(len(words))
    for back in (1, 2, 3, 4):
        again[back:] = np.maximum(again[back:], (words[back:] == words[:-back]) & (owner[back:] == owner[:-back]))
    total = np.bincount(owner, minlength=n)
    share = np.bincount(owner, weights=again, minlength=n) / np.maximum(total, 1)
    size = np.linalg.norm(counts, axis=1, keepdims=True)
    steps = np.clip(share[:, None] * REPEATS - np.arange(REPEATS), 0, 1)  # a share fills so many of the columns
    return np.concatenate([counts, steps * size / 4], axis=1).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_neighbourhood(counts: np.ndarray, labels: np.ndarray, rank: int = 64, seed: int = 0) -> Neighbourhood:
    """Weigh terms by rarity and keep the ``rank`` strongest directions (randomised subspace iteration)."""
    prior = float((labels.sum() + 1) / (len(labels) + 1))
    seen = (counts > 0).sum(axis=0)
    weights = (np.log((1 + len(counts)) / (1 + seen)) + 1).astype(np.float32)
    rows = _unit(counts * weights)
    if not len(rows):
        return Neighbourhood(weights, np.zeros((rows.shape[1], 1), np.float32), np.zeros((0, 1)), labels, prior)
    basis = np.random.default_rng(seed).standard_normal((rows.shape[1], min(rank, *rows.shape))).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return Neighbourhood(weights, basis, _unit(rows @ basis), labels.astype(np.float32), prior)


def vote(counts: np.ndarray, model: Neighbourhood, neighbours: int = 15) -> np.ndarray:
    """Label shares of the nearest labelled rows, weighted by similarity; rows without terms get ``NO_TEXT``."""
    if not len(model.labels):
        return np.full(len(counts), model.prior)
    vectors = _unit(_unit(counts * model.weights) @ model.projection)
    cosines = vectors @ model.vectors.T
    k = min(neighbours, cosines.shape[1])
    best = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    near = np.take_along_axis(cosines, best, axis=1).clip(0) ** 8
    total = near.sum(axis=1)
    found = np.where(total > 0, (near * model.labels[best]).sum(axis=1) / np.maximum(total, 1e-30), model.prior)
    return np.where(counts[:, :TERMS].any(axis=1), found, NO_TEXT)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500) -> Neighbourhood:
    """Learn from up to ``per_class`` labelled documents of each class; ``labels`` has ``doc_id`` and ``label``.

    Without any labels every document scores 1: nothing speaks against it.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            yield rows_of(rows, ["label"], counts=pa.array([c.tobytes() for c in term_counts(data, offsets)]))

    sample = labelled_sample(docs, labels, label, per_class).mapInArrow(measure, "label int, counts binary").toArrow()
    counts = np.frombuffer(b"".join(sample.column("counts").to_pylist()), dtype=np.float32)
    found = sample.column("label").to_numpy()
    order = np.lexsort((counts.reshape(len(found), TERMS + REPEATS).sum(axis=1), found))
    return fit_neighbourhood(counts.reshape(len(found), TERMS + REPEATS)[order], found[order])


def quality_score(model: Neighbourhood) -> Callable[[Column], Column]:
    """A column function from a text to its score between 0 and 1; a null or empty text always gets ``NO_TEXT``.

    Every text is scored alone and whole, in slices of bounded size, so repeated rows have equal scores.
    """

    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [vote(term_counts(data, offsets), model) for _, data, offsets in text_slices([batch])]
        return pa.array(np.concatenate([np.empty(0), *found]).clip(0, 1), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()  # evaluated once, also below filters
