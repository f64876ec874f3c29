"""Passages of benchmark items in training texts, found by spaced seeds and verified word by word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from macropanel.llm.scratch import stored
from macropanel.llm.text_arrays import LETTER, LOWER, MULTIPLIER, RollingHash, mixed, powers, span_hashes, text_slices, word_bounds

# Offsets of the words a seed reads; the ones between may differ. Together they hit every 13 words with up to 2 changed.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
WINDOW, NEEDED = 13, 11
PART_WORDS = 4_000_000
FILTER_BITS = 22
WORDS = LETTER.copy()
WORDS[48:58] = True
# letters of scripts written without spaces, each of which counts as a word in short items
UNSPACED = (
    (0xE00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007), (0x3040, 0x312F), (0x31A0, 0x31FF),
    (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9DF), (0xF900, 0xFAFF), (0xFF66, 0xFF9D), (0x1B000, 0x1B16F), (0x20000, 0x323AF),
)
LEAKS = "array<struct<item_id:bigint,first_word:int,words:int,matched:int>>"


@dataclass(frozen=True)
class ShortItems:
    """Items too short for seeds: by length, their hashes in order and their ids; by length of a beginning, its hashes."""

    whole: dict[int, tuple[np.ndarray, np.ndarray]]
    begun: dict[int, np.ndarray]


@dataclass(frozen=True)
class SeedIndex:
    """The words of some items end to end, and their spaced hashes in order."""

    words: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    hashes: list[np.ndarray]
    places: list[np.ndarray]
    filters: list[np.ndarray]
    short: ShortItems


def words_of(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of the texts and each text's bounds among them, slice by slice; punctuation and case don't count."""
    out = []
    for rows, data, offsets in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        owner, starts, ends = word_bounds(data, offsets, WORDS)
        out.append((span_hashes(LOWER[data], starts, ends), np.searchsorted(owner, np.arange(rows.num_rows + 1))))
    return out


def spaced_hashes(words: np.ndarray, bounds: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Places at which the mask fits into one text, and the hashes of the words it reads there."""
    span = mask[-1] + 1
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    places = np.flatnonzero(room >= span)
    factors = powers(MULTIPLIER, len(mask) + 1)
    return places, mixed(reduce(np.add, (words[places + at] * factors[i + 1] for i, at in enumerate(mask))))


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point its lower case, and 0 outside words, 1 inside them, 2 for a letter that is a word of its own."""
    from unicodedata import category

    every = [chr(i) for i in range(UNSPACED[-1][1] + 2)]
    lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in every], dtype=np.uint32)
    kinds = np.array([category(c)[0] in "LMN" for c in every], dtype=np.uint8)
    for first, last in UNSPACED:
        kinds[first : last + 1] *= 2
    return lower, kinds


def fine_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' words, letters of scripts without spaces standing alone; their first bytes; each text's bounds."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    a, (b, c, d) = padded[at], (padded[at + i] & 63 for i in (1, 2, 3))
    sizes = [a < 0x80, a < 0xE0, a < 0xF0]
    codes = np.select(sizes, [a, (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c], (a & 7) << 18 | b << 12 | c << 6 | d)
    lower, kinds = _letters()
    codes = np.minimum(codes, len(lower) - 1)
    kind = kinds[codes]
    goes_on = np.zeros(len(at) + 1, dtype=bool)
    goes_on[1:-1] = (kind[1:] == 1) & (kind[:-1] == 1)
    goes_on[np.searchsorted(at, offsets)] = False
    starts, ends = np.flatnonzero((kind > 0) & ~goes_on[:-1]), np.flatnonzero((kind > 0) & ~goes_on[1:]) + 1
    return span_hashes(lower[codes], starts, ends), at[starts], np.searchsorted(at[starts], offsets)


def _beginning(size: int) -> int:
    """How many of an item's first words are looked up before the whole item: a power of two, 16 at most."""
    return min(1 << (size.bit_length() - 1), 16)


def index_short(texts: pa.Array, ids: np.ndarray) -> ShortItems:
    """Index whole items by the hash of all their words; items without any word match nothing."""
    whole: dict[int, list[tuple[int, int]]] = {}
    begun: dict[int, set[int]] = {}
    done = 0
    for rows, data, offsets in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        words, _, bounds = fine_words(data, offsets)
        some = np.flatnonzero(np.diff(bounds))
        first, sizes = bounds[some], np.diff(bounds)[some]
        heads = np.array([_beginning(size) for size in sizes.tolist()], dtype=np.int64)
        spans = RollingHash(words)
        hashes, starts = spans.spans(first, first + sizes), spans.spans(first, first + heads)
        for item, size, value, head, start in zip(*(v.tolist() for v in (ids[done + some], sizes, hashes, heads, starts)), strict=True):
            whole.setdefault(size, []).append((value, item))
            begun.setdefault(head, set()).add(start)
        done += rows.num_rows
    ordered = {size: sorted(found) for size, found in whole.items()}
    return ShortItems(
        {size: (np.array([h for h, _ in f], np.uint64), np.array([i for _, i in f], np.int64)) for size, f in ordered.items()},
        {head: np.array(sorted(found), np.uint64) for head, found in begun.items()},
    )


def _short_overlaps(texts: pa.Array, short: ShortItems) -> list[list[dict]]:
    """Per text: every place that holds a short item whole."""
    found: list[list[dict]] = []
    for rows, data, offsets in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        here: list[list[dict]] = [[] for _ in range(rows.num_rows)]
        words, first_bytes, bounds = fine_words(data, offsets)
        owner, starts, _ = word_bounds(data, offsets, WORDS)
        number = np.searchsorted(starts, first_bytes, side="right") - 1
        before = np.searchsorted(owner, np.arange(rows.num_rows))
        room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
        spans = RollingHash(words)
        for head, hashes in short.begun.items():
            at = np.flatnonzero(room >= head)
            values = spans.spans(at, at + head)
            at = at[hashes[np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)] == values]
            for size, (whole, ids) in short.whole.items():
                if _beginning(size) != head:
                    continue
                fits = at[room[at] >= size]
                values = spans.spans(fits, fits + size)
                low, high = np.searchsorted(whole, values), np.searchsorted(whole, values, side="right")
                for i in np.flatnonzero(high > low):
                    a, b = number[fits[i]], number[fits[i] + size - 1] + 1
                    text = int(owner[a])
                    place = {"first_word": int(a - before[text]), "words": int(b - a), "matched": int(b - a)}
                    here[text] += [{"item_id": item, **place} for item in ids[low[i] : high[i]].tolist()]
        found += here
    return found


def build_index(items: pa.Table) -> SeedIndex:
    """Index the items' seeds; items of fewer than ``WINDOW`` words, in which no seed would tell a leak, are indexed whole."""
    found = words_of(items.column("text").combine_chunks())
    words = np.concatenate([np.empty(0, np.uint64), *(w for w, _ in found)])
    sizes = np.concatenate([np.empty(0, np.int64), *(np.diff(b) for _, b in found)])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    hashes, places, filters = [], [], []
    for mask in MASKS:
        at, values = spaced_hashes(words, bounds, mask)
        order = np.argsort(values)
        seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        seen[values >> np.uint64(64 - FILTER_BITS)] = True
        hashes.append(values[order])
        places.append(at[order])
        filters.append(seen)
    ids, few = items.column("item_id").to_numpy(), sizes < WINDOW
    short = index_short(items.column("text").combine_chunks().filter(pa.array(few)), ids[few])
    return SeedIndex(words, bounds, ids, hashes, places, filters, short)


def _overlaps(words: np.ndarray, bounds: np.ndarray, index: SeedIndex) -> list[list[dict]]:
    """Per text: every item of which some ``WINDOW`` words in line have ``NEEDED`` or more in common with it."""
    hits = []
    for mask, hashes, places, seen in zip(MASKS, index.hashes, index.places, index.filters, strict=True):
        at, values = spaced_hashes(words, bounds, mask)
        maybe = seen[values >> np.uint64(64 - FILTER_BITS)]
        at, values = at[maybe], values[maybe]
        first, last = np.searchsorted(hashes, values), np.searchsorted(hashes, values, side="right")
        times = last - first
        here = np.repeat(at, times)
        there = places[np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())]
        text = np.searchsorted(bounds, here, side="right") - 1
        item = np.searchsorted(index.bounds, there, side="right") - 1
        hits.append(np.stack([text, item, here - there], axis=1))
    found: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
    for text, item, shift in np.unique(np.concatenate(hits), axis=0).tolist():
        low = max(bounds[text], index.bounds[item] + shift)
        high = min(bounds[text + 1], index.bounds[item + 1] + shift)
        same = np.concatenate([[0], np.cumsum(words[low:high] == index.words[low - shift : high - shift])])
        good = np.flatnonzero(same[WINDOW:] - same[:-WINDOW] >= NEEDED) if high - low >= WINDOW else ()
        if len(good):
            a, b = int(good[0]), int(good[-1]) + WINDOW
            found[text].append(
                {"item_id": index.items[item], "first_word": low + a - bounds[text], "words": b - a, "matched": same[b] - same[a]}
            )
    return found


def benchmark_leaks(spark: SparkSession, items: DataFrame, part_words: int = PART_WORDS) -> Callable[[Column], Column]:
    """A column function from a text to the benchmark items it repeats, with place and length in words.

    ``items`` has ``item_id`` and ``text``. The items are shared with the tasks in parts of about ``part_words``
    words, so any number of them fits into memory: a text is searched once for each part. Null and empty texts
    give an empty list; repeated items are each reported. Items of fewer than ``WINDOW`` words count where a text
    holds them whole; in scripts without spaces they may stand anywhere in a clause.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    bytes_held = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + bytes_held // (6 * part_words)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.int32()) for n in ("first_word", "words", "matched"))]))

    def searcher(number: int) -> Callable[[Column], Column]:
        shared = spark.sparkContext.broadcast(build_index(items.where(part == number).toArrow()))

        def search(texts: pa.Array) -> pa.Array:
            index = shared.value
            found = [leaks for w, b in words_of(texts) for leaks in _overlaps(w, b, index)]
            if index.short.whole:
                found = [a + b for a, b in zip(found, _short_overlaps(texts, index.short), strict=True)]
            return pa.array(found, kind)

        return F.arrow_udf(search, LEAKS).asNondeterministic()

    searchers = [searcher(number) for number in range(parts)]
    return lambda text: F.concat(*(search(text) for search in searchers))


def without_common_items(found: DataFrame, share: float = 0.001, least: int = 10) -> DataFrame:
    """``found`` with its column ``leaks`` freed of short items that are ordinary phrases rather than leaks.

    An item of fewer than ``WINDOW`` words is common when more than ``share`` of all rows, and more than ``least`` rows, hold
    it. Longer items always count.
    """
    found = stored(found)
    short = F.array_distinct(F.transform(F.filter("leaks", lambda x: x["words"] < WINDOW), lambda x: x["item_id"]))
    holders = found.select(F.explode(short).alias("item_id")).groupBy("item_id").agg(F.count("*").alias("rows"))
    common = [r.item_id for r in holders.where(F.col("rows") > max(least, share * found.count())).collect()]  # at most one for each item
    if not common:
        return found
    return found.withColumn("leaks", F.filter("leaks", lambda x: (x["words"] >= WINDOW) | ~x["item_id"].isin(common)))
