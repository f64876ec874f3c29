"""Document fingerprints by consistent weighted sampling: their likeness estimates generalised Jaccard similarity."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from macropanel.llm.scratch import stored
from macropanel.llm.text_arrays import LOWER, MULTIPLIER, SPACE, mixed, span_hashes, text_slices, word_bounds

SAMPLES, BLOCK = 64, 4096
KEPT = 1 << 16
EMPTY = bytes(2 * SAMPLES)
FACTORS = mixed(np.arange(1, 5 * SAMPLES // 2 + 1, dtype=np.uint64)) | np.uint64(1)


def draws(terms: np.ndarray) -> np.ndarray:
    """Per term and sample, from the term's 64-bit hash alone: gamma(2, 1) steps, uniform shifts, log gamma(2, 1) levels, and the result for weight 1."""
    out = np.empty((4, len(terms), SAMPLES), dtype=np.float32)
    for at in range(0, len(terms), 128):  # small enough for the processor's cache
        step, shift, level, single = out[:, at : at + 128]
        bits = terms[at : at + 128, None] * FACTORS
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(MULTIPLIER)
        bits ^= bits >> np.uint64(29)
        halves = bits.view(np.uint32).astype(np.float32)
        halves += np.float32(0.5)
        halves *= np.float32(2.0**-32 * (1 - 2.0**-23))  # below 1 after rounding, too
        one, two, three, four = (halves[:, n * SAMPLES : (n + 1) * SAMPLES] for n in range(4))
        np.log(-np.log(one * two), out=level)
        np.negative(np.log(three * four), out=step)
        shift[:] = halves[:, 4 * SAMPLES : 5 * SAMPLES]
        single[:] = level + step * shift - step
    return out


@cache
def _kept() -> tuple[np.ndarray, np.ndarray]:
    """Terms met lately, each in the place that its lower bits name, and their draws."""
    return np.zeros(KEPT, dtype=np.uint64), np.repeat(draws(np.zeros(1, np.uint64)), KEPT, axis=1)


def _draws_of(terms: np.ndarray) -> tuple[np.ndarray, Callable[[int, np.ndarray], np.ndarray]]:
    """The results of terms for weight 1, and a function that gives one kind of draw for some of them."""
    names, table = _kept()
    place = (terms % np.uint64(KEPT)).astype(np.int64)
    new = np.flatnonzero(names[place] != terms)
    if len(new):
        names[place[new]], table[:, place[new]] = terms[new], draws(terms[new])
    lost = np.flatnonzero(names[place] != terms)  # two terms of this block have one place
    single = table[3][place]
    if not len(lost):
        return single, lambda kind, some: table[kind][place[some]]
    again = draws(terms[lost])
    single[lost] = again[3]

    def pick(kind: int, some: np.ndarray) -> np.ndarray:
        out = table[kind][place[some]]
        both, here, there = np.intersect1d(some, lost, return_indices=True)
        out[here] = again[kind][there]
        return out

    return single, pick


def signature(terms: np.ndarray, weights: np.ndarray) -> bytes:
    """One 16-bit sample after another: the chance that two signatures agree in one is sum(min) / sum(max) of the weights.

    ``terms`` are 64-bit hashes, each given once.
    """
    least = np.full(SAMPLES, np.inf, dtype=np.float32)
    chosen, columns = np.zeros(SAMPLES, dtype=np.uint64), np.arange(SAMPLES)
    for at in range(0, len(terms), BLOCK):
        term, weight = terms[at : at + BLOCK], weights[at : at + BLOCK]
        value, pick = _draws_of(term)
        notch = np.zeros(value.shape, dtype=np.float32)
        heavy = np.flatnonzero(weight > 1)
        if len(heavy):
            r, b = pick(0, heavy), pick(1, heavy)
            notch[heavy] = np.floor(np.log(weight[heavy], dtype=np.float32)[:, None] / r + b)
            value[heavy] = pick(2, heavy) - r * (notch[heavy] - b) - r
        best = value.argmin(axis=0)
        low = value[best, columns]
        fresh = low < least
        name = term[best] ^ mixed(notch[best, columns].astype(np.uint64))
        least, chosen = np.where(fresh, low, least), np.where(fresh, name, chosen)
    return (mixed(chosen + np.uint64(1)) >> np.uint64(48)).astype("<u2").tobytes() if len(terms) else EMPTY


def fingerprints_of(texts: pa.Array) -> list[bytes]:
    """Signatures of texts, their terms being words between white space in lower case, weighted by count."""
    out = []
    for rows, data, offsets in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        owner, starts, ends = word_bounds(data, offsets, ~SPACE)
        terms = span_hashes(LOWER[data], starts, ends)
        bounds = np.searchsorted(owner, np.arange(rows.num_rows + 1))
        out += [signature(*np.unique(terms[a:b], return_counts=True)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


def likeness(left: bytes, right: bytes) -> float:
    """The share of equal samples."""
    return float((np.frombuffer(left, "<u2") == np.frombuffer(right, "<u2")).mean())


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


RESULT = (
    "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _compared(ids: pa.Array, texts: list[str], own: list[bytes], next_texts: list[str], next_own: list[bytes]) -> list[pa.Array]:
    edited = [edited_text(a, b) for a, b in zip(texts, next_texts, strict=True)]
    prints = fingerprints_of(pa.array(edited, pa.large_string()))
    return [
        ids,
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array([p.hex() for p in own], pa.string()),
        pa.array([p.hex() for p in prints], pa.string()),
        pa.array([likeness(a, b) for a, b in zip(own, prints, strict=True)], pa.float64()),
        pa.array([likeness(a, b) for a, b in zip(own, next_own, strict=True)], pa.float64()),
    ]


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """How alike each document's fingerprint is to that of its edited text and to that of the next document.

    The next document is the one with the next larger id; the last one's is the first. The edit is
    :func:`edited_text`. Documents are sorted over range partitions, where a task sees a row's successor; only
    the last row of each partition is left to a second, small step with the first rows of the partitions.
    Null texts count as empty, empty texts are fully alike, and rows with equal ids follow each other.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    columns = [id_col, *(c.split()[0] for c in RESULT.split(", "))]

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that still lacks its successor
        for rows in (rows for rows, _, _ in text_slices(batches)):
            texts, own = rows.column("text").to_pylist(), fingerprints_of(rows.column("text"))
            if last is None:
                yield edge(rows.slice(0, 1), False)
                held = rows.column("id")
            else:
                texts, own = [last[0], *texts], [last[1], *own]
                held = pa.concat_arrays([last[2].column("id"), rows.column("id")])
            found = _compared(held[:-1], texts[:-1], own[:-1], texts[1:], own[1:])
            blank = len(held) - 1
            yield pa.RecordBatch.from_arrays([*found, pa.nulls(blank, pa.string()), pa.nulls(blank, pa.bool_())], [*columns, "text", "tail"])
            last = (texts[-1], own[-1], rows.slice(rows.num_rows - 1))
        if last is not None:
            yield edge(last[2], True)

    def edge(row: pa.RecordBatch, tail: bool) -> pa.RecordBatch:
        empty = [pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())]
        return pa.RecordBatch.from_arrays([row.column("id"), *empty, row.column("text"), pa.array([tail])], [*columns, "text", "tail"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts, following = rows.column("text"), rows.column("following")
            found = _compared(rows.column("id"), texts.to_pylist(), fingerprints_of(texts), following.to_pylist(), fingerprints_of(following))
            yield pa.RecordBatch.from_arrays(found, columns)

    ordered = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    compared = stored(ordered.mapInArrow(within, f"`{id_col}` {kind}, {RESULT}, text string, tail boolean"))
    edges = compared.where("tail is not null").select(F.col(id_col).alias("id"), "text", "tail")
    order = Window.orderBy("id", F.xxhash64("text"), "tail")  # two rows for each partition
    first = F.first("text").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    tails = edges.withColumn("following", F.coalesce(F.lead("text").over(order), first)).where("tail")
    return compared.where("tail is null").select(columns).union(tails.mapInArrow(across, f"`{id_col}` {kind}, {RESULT}"))
