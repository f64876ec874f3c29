"""Toxic passages as maximal-scoring runs of words, with significance from extreme-value statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from macropanel.llm.samples import labelled_sample
from macropanel.llm.text_arrays import LETTER, LOWER, rows_of, span_hashes, text_slices, word_bounds

BINS = 1 << 22
PASSAGES = "array<struct<first_word:int,words:int,score:float>>"


@dataclass(frozen=True)
class ToxicLexicon:
    """Word scores by hash bin, the extreme-value parameters, and the calibration of a document's evidence."""

    scores: np.ndarray
    decay: float
    scale: float
    slope: float
    offset: float


def word_bins(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owning row and hash bin of every word: runs of letters, A-Z in lower case."""
    owner, starts, ends = word_bounds(data, offsets, LETTER)
    return owner, (span_hashes(LOWER[data], starts, ends) % np.uint64(BINS)).astype(np.int64)


def log_odds(toxic: np.ndarray, clean: np.ndarray, prior: float = 0.5, certainty: float = 0.5) -> np.ndarray:
    """Log-odds of each word between the classes under a Dirichlet prior, drawn towards 0 by ``certainty`` deviations."""
    a, b = toxic + prior, clean + prior
    delta = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    return np.sign(delta) * np.maximum(np.abs(delta) - certainty * np.sqrt(1 / a + 1 / b), 0)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, end, score) in linear time, after Ruzzo and Tompa.

    Only positive scores start or end a segment, so the scan steps over them and takes sums in between.
    """
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    found: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum at the end
    links: list[int] = []  # the nearest earlier candidate whose sum before is lower
    for at in np.flatnonzero(scores > 0).tolist():
        first, low, high = at, total[at], total[at + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = links[j]
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:], links[j:]
        found.append((first, at + 1, low, high))
        links.append(j)
    return [(first, end, high - low) for first, end, low, high in found]


def passages_of(bins: np.ndarray, lexicon: ToxicLexicon, level: float = 0.01) -> list[tuple[int, int, float]]:
    """Segments expected less than ``level`` times in a clean text of this length; scores are in excess log units."""
    scores = lexicon.scores[bins]
    expected = np.log(lexicon.scale * max(len(bins), 1))
    if lexicon.decay * scores.clip(0).sum() - expected <= -np.log(level):
        return []
    found = ((a, b - a, lexicon.decay * s - expected) for a, b, s in maximal_segments(scores))
    return [x for x in found if x[2] > -np.log(level)]


def fit_extremes(scores: np.ndarray, clean: list[np.ndarray]) -> tuple[float, float]:
    """Decay and scale of the best segment's score in clean texts: P(best > s) = 1 - exp(-scale n exp(-decay s))."""
    sample = scores[np.concatenate(clean)] if clean else np.array([-1.0])
    low, high = 0.0, 20.0
    for _ in range(60):  # the positive root of mean(exp(decay s)) = 1; the mean score is negative
        middle = (low + high) / 2
        low, high = (low, middle) if np.exp(middle * sample).mean() > 1 else (middle, high)
    decay = min(low, 5.0)
    best = [max((s for *_, s in maximal_segments(scores[b])), default=0.0) for b in clean if len(b)]
    sizes = [len(b) for b in clean if len(b)]
    return decay, (len(best) + 1) / (1 + float(np.dot(sizes, np.exp(-decay * np.array(best)))) if best else 1.0)


def fit_logistic(evidence: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic regression on one variable."""
    rows, beta = np.stack([evidence, np.ones(len(evidence))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(rows @ beta).clip(-30, 30)))
        slope = rows.T @ (labels - p) - penalty * beta
        beta += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty * np.eye(2), slope).clip(-2, 2)
    return float(beta[0]), float(beta[1])


def evidence_of(found: list[tuple[int, int, float]]) -> float:
    """A document's evidence: the damped sum of its passages' excess scores."""
    return float(np.log1p(sum(s for *_, s in found)))


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for rows, data, offsets in text_slices(batches):
        owner, bins = word_bins(data, offsets)
        yield rows, np.split(bins, np.searchsorted(owner, np.arange(1, rows.num_rows)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 4000, drift: float = 0.2
) -> ToxicLexicon:
    """Learn word scores from three quarters of a labelled sample, and their significance from the rest.

    The sample holds up to ``per_class`` documents of each class. ``drift`` is what every word costs, so that
    clean text scores below zero. Without labels of both classes no passage is significant.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _by_text(batches):
            kinds = rows.column("label").to_numpy()
            for kind in (0, 1):
                mine = [t for t, k in zip(texts, kinds, strict=True) if k == kind]
                bins, times = np.unique(np.concatenate([np.empty(0, np.int64), *mine]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bins), kind, np.int32)), pa.array(bins.astype(np.int32)), pa.array(times)],
                    ["label", "bin", "times"],
                )

    def keep_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _by_text(batches):
            yield rows_of(rows, ["label"], bins=pa.array([t.astype(np.int32).tobytes() for t in texts]))

    sample = labelled_sample(docs, labels, label, per_class)
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    counted = sample.where(part > 0).mapInArrow(count, "label int, bin int, times bigint")
    counted = counted.groupBy("label", "bin").agg(F.sum("times").alias("times")).toArrow()
    kinds, bins, times = (counted.column(c).to_numpy() for c in ("label", "bin", "times"))
    toxic, clean = (np.bincount(bins[kinds == k], times[kinds == k], minlength=BINS) for k in (1, 0))
    if not toxic.any() or not clean.any():
        return ToxicLexicon(np.full(BINS, -drift, np.float32), 1.0, 1.0, 1.0, -5.0)
    scores = (log_odds(toxic, clean) - drift).astype(np.float32)

    rest = sample.where(part == 0).mapInArrow(keep_bins, "label int, bins binary").orderBy("label", "bins").toArrow()
    found = rest.column("label").to_numpy()
    texts = [np.frombuffer(b, dtype=np.int32) for b in rest.column("bins").to_pylist()]
    decay, scale = fit_extremes(scores, [t for t, k in zip(texts, found, strict=True) if k == 0])
    lexicon = ToxicLexicon(scores, decay, scale, 1.0, 0.0)
    evidence = np.array([evidence_of(passages_of(t, lexicon)) for t in texts])
    slope, offset = fit_logistic(evidence, found) if len({*found}) == 2 else (2.5, -6.0)
    return ToxicLexicon(scores, decay, scale, slope, offset)


def toxic_passages(spark: SparkSession, lexicon: ToxicLexicon) -> Callable[[Column], Column]:
    """A column function from a text to ``score`` (0 to 1) and ``passages``: every significant toxic run of words.

    A null or empty text, and one without significant passages, gets the score of no evidence.
    """
    shared = spark.sparkContext.broadcast(lexicon)  # 16 MiB, whatever the vocabulary

    def find(texts: pa.Array) -> pa.Array:
        batch, model = pa.RecordBatch.from_arrays([texts], ["text"]), shared.value
        found = [passages_of(bins, model) for _, texts in _by_text([batch]) for bins in texts]
        logits = model.slope * np.array([evidence_of(f) for f in found]) + model.offset
        rows = [[{"first_word": a, "words": n, "score": s} for a, n, s in f] for f in found]
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("score", pa.float32())]))
        return pa.StructArray.from_arrays(
            [pa.array(1 / (1 + np.exp(-logits)), pa.float64()), pa.array(rows, kind)], ["score", "passages"]
        )

    return F.arrow_udf(find, f"struct<score:double,passages:{PASSAGES}>").asNondeterministic()
