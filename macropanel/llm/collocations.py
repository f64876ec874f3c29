"""Frequent phrases of two to four words, counted as a weighted de Bruijn graph.

From every word on, the longest phrase within its piece of text (four words, fewer at the end of the piece) is an edge
of the graph, weighted by how often it comes. The count of a shorter phrase is the weight that flows through its node:
that of all edges which begin with it, those at piece ends included.

A first pass counts all phrases by their hashes, spread over all tasks, and never counts too few. An edge ends, as at the
end of a piece, before the word that makes it too rare for a frequent phrase. So rare phrases, nearly all there are in a
large corpus, are never written out as text; this saves work and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from macropanel.llm.scratch import stored
from macropanel.llm.text_arrays import LOWER, MULTIPLIER, mixed, span_hashes, text_slices, word_bounds

CELL_BITS, PART_BITS = 35, 11  # cells for hashes, and the parts that they are counted in
INNER_BITS = CELL_BITS - PART_BITS
HELD = 1 << 23
BITS_EACH, PROBES, LEAST_BITS = 16, 4, 24
TEXT_BYTES = 4 << 20
LONGEST = 4

PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[[*b".,;:!?\n\v\f\r"]] = True
IN_WORD = ~PIECE_END
IN_WORD[[9, 32]] = False


class Words:
    """The words of a slice of texts in lower case: places, which ones have a successor in their piece, and phrase hashes."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.data = LOWER[data]
        self.row, self.starts, self.ends = word_bounds(self.data, offsets, IN_WORD)
        piece = np.cumsum(PIECE_END[self.data], dtype=np.int32)
        languages = rows.column("lang").dictionary_encode()
        self.languages, self.language = languages.dictionary, languages.indices.to_numpy()[self.row]
        self.goes_on = np.zeros(len(self.row), dtype=bool)
        self.goes_on[:-1] = (self.row[1:] == self.row[:-1]) & (piece[self.starts[1:]] == piece[self.starts[:-1]]) if len(piece) else False
        words = span_hashes(self.data, self.starts, self.ends)
        names = np.array([hash_text(x) for x in self.languages.to_pylist()], dtype=np.uint64)
        # mixed once more, as the name of a language may be a word too
        self.hashes = [mixed(words + mixed(names)[self.language])]  # of the phrases of 1, 2, .. words from each word on
        self.fits = [np.ones(len(words), dtype=bool)]
        for size in range(1, LONGEST):
            self.fits.append(np.append(self.fits[-1][1:], False) & self.goes_on)
            self.hashes.append(mixed(self.hashes[-1] * np.uint64(MULTIPLIER) + np.append(words[size:], np.zeros(min(size, len(words)), np.uint64))))


def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode(), np.uint8)
    return int(span_hashes(data, np.zeros(1, np.int64), np.array([len(data)]))[0])


def _cells(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes) >> np.uint64(64 - CELL_BITS)


def _tallied(cells: np.ndarray) -> pa.RecordBatch:
    """Counts of ``cells`` by part: the steps from each cell to the next (lower and upper bytes) and counts up to 255."""
    cells = np.sort(cells)
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    counts = np.minimum(np.diff(np.append(first, len(cells))), 255).astype(np.uint8)
    cells = cells[first]
    bounds = np.searchsorted(cells, np.arange((1 << PART_BITS) + 1, dtype=np.uint64) << np.uint64(INNER_BITS))
    inner = (cells & np.uint64((1 << INNER_BITS) - 1)).astype(np.int64)
    steps = np.diff(inner, prepend=0)
    heads = bounds[:-1][bounds[1:] > bounds[:-1]]
    steps[heads] = inner[heads]

    def column(values: np.ndarray) -> pa.Array:
        places = (bounds * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(places), pa.py_buffer(values)])

    columns = [pa.array(np.arange(len(bounds) - 1, dtype=np.int32)), column(steps.astype("<u2")), column((steps >> 16).astype(np.uint8)), column(counts)]
    return pa.RecordBatch.from_arrays(columns, ["part", "low", "high", "counts"])


class CellFilter:
    """A Bloom filter of cells. Those of one part have a stretch of bits of their own, so parts can be filled apart."""

    def __init__(self, bits: int, packed: np.ndarray):
        self.bits, self.packed = bits, packed

    @staticmethod
    def places(cells: np.ndarray, bits: int) -> Iterator[np.ndarray]:
        """The bits of each cell within its part's stretch."""
        spread = mixed(cells + np.uint64(MULTIPLIER))
        step = (spread >> np.uint64(32)) | np.uint64(1)
        for probe in range(PROBES):
            yield (spread + np.uint64(probe) * step) & np.uint64((1 << bits - PART_BITS) - 1)

    def holds(self, cells: np.ndarray) -> np.ndarray:
        found = np.ones(len(cells), dtype=bool)
        start = (cells >> np.uint64(INNER_BITS)) << np.uint64(self.bits - PART_BITS)
        for place in self.places(cells, self.bits):
            at = start + place
            found &= (self.packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def _frequent_cells(docs: DataFrame, least: int) -> CellFilter:
    """The cells whose phrases may come ``least`` times; its size goes by their number, not by that of all phrases."""
    least = min(least, 255)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows, data, offsets in text_slices(batches):
            words = Words(rows, data, offsets)
            held += [_cells(h[fits]) for h, fits in zip(words.hashes, words.fits, strict=True)]
            size += sum(map(len, held[-LONGEST:]))
            if size >= HELD:
                yield _tallied(np.concatenate(held))
                held, size = [], 0
        if size:
            yield _tallied(np.concatenate(held))

    def add(part: pa.Table) -> pa.Table:
        counted = []
        for row in part.to_pylist():
            steps = np.frombuffer(row["low"], "<u2") + (np.frombuffer(row["high"], np.uint8).astype(np.int64) << 16)
            counted.append((np.cumsum(steps) << 8 | np.frombuffer(row["counts"], np.uint8)).astype(np.uint32))
        counted = np.sort(np.concatenate(counted))
        cells = counted >> 8
        first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
        often = np.add.reduceat(counted & 255, first, dtype=np.int64) >= least if len(first) else np.empty(0, bool)
        return pa.table({"part": part["part"][:1], "cells": pa.array([cells[first][often].astype("<u4").tobytes()], pa.binary())})

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cells = np.frombuffer(row["cells"], "<u4").astype(np.uint64) + np.uint64(row["part"] << INNER_BITS)
                stretch = np.zeros(1 << bits - PART_BITS, dtype=bool)
                for place in CellFilter.places(cells, bits):
                    stretch[place] = True
                packed = np.packbits(stretch, bitorder="little").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]], pa.int32()), pa.array([packed], pa.binary())], ["part", "cells"])

    tallies = docs.mapInArrow(tally, "part int, low binary, high binary, counts binary")
    parts = stored(tallies.groupBy("part").applyInArrow(add, "part int, cells binary"))
    number = (parts.agg(F.sum(F.octet_length("cells"))).first()[0] or 0) // 4
    bits = max(LEAST_BITS, (number * BITS_EACH - 1).bit_length())
    packed = np.zeros(1 << bits - 3, dtype=np.uint8)
    size = len(packed) >> PART_BITS
    for part, stretch in parts.mapInArrow(flag, "part int, cells binary").toLocalIterator():
        packed[part * size : (part + 1) * size] = np.frombuffer(stretch, np.uint8)
    return CellFilter(bits, packed)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Spans of ``data`` as strings; the blanks between words become one space."""
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
    strings = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(taken)])
    return pc.replace_substring_regex(strings, r"[ \t]+", " ")


def _edges(docs: DataFrame, often: CellFilter) -> DataFrame:
    """``lang, words, phrase, times``: edges of two words and more, frequent words, and the number of all words (0)."""
    bits, shared = often.bits, docs.sparkSession.sparkContext.broadcast(often.packed)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = CellFilter(bits, shared.value)
        for rows, data, offsets in text_slices(batches, limit=TEXT_BYTES):
            words = Words(rows, data, offsets)
            totals = np.bincount(words.language, minlength=len(words.languages))
            yield counted(words.languages, np.arange(len(totals)), np.zeros(len(totals), np.int64), pa.array([""] * len(totals), pa.large_string()), totals)
            size, names = np.zeros(len(words.row), dtype=np.int64), np.zeros(len(words.row), dtype=np.uint64)
            left = single = np.arange(len(size))
            for n in range(1, LONGEST + 1):
                left = left[words.fits[n - 1][left]]
                left = left[known.holds(_cells(words.hashes[n - 1][left]))]
                size[left], names[left] = n, words.hashes[n - 1][left]
                single = left if n == 1 else single
            edge = np.flatnonzero(size > 1)
            for first, length, name in ((single, np.ones(len(single), np.int64), words.hashes[0][single]), (edge, size[edge], names[edge])):
                _, at, times = np.unique(name, return_index=True, return_counts=True)
                a, length = first[at], length[at]
                yield counted(words.languages, words.language[a], length, _strings(words.data, words.starts[a], words.ends[a + length - 1]), times)

    def counted(languages: pa.Array, language: np.ndarray, sizes: np.ndarray, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        columns = [languages.take(pa.array(language)).cast(pa.string()), pa.array(sizes, pa.int32()), phrases.cast(pa.string()), pa.array(times, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "times"])

    found = docs.mapInArrow(emit, "lang string, words int, phrase string, times bigint")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times"))


def _part(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """``lang, phrase, words, times`` of all phrases up to ``LONGEST`` words that come ``least`` times in a language.

    ``words`` is the phrase's length; a row of length 0 has the number of all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    edges = _edges(texts, _frequent_cells(texts, least)).withColumn("edge", F.split("phrase", " "))
    sizes = F.sequence(F.least(F.lit(2), F.col("words")), F.col("words"))  # a word alone has no shorter phrases
    node = F.transform(sizes, lambda size: F.struct(_part(F.col("edge"), 1, size).alias("phrase"), size.alias("words")))
    flow = edges.select("lang", "times", F.inline(node)).groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times"))
    return flow.select("lang", "phrase", "words", "times").where((F.col("times") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose words come together more often than their parts suggest.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). A-Z count as lower case, phrases don't cross punctuation or line
    ends, and words stand between blanks. A phrase of 2 to ``LONGEST`` words with ``a`` of at least ``least`` occurrences
    is judged at its weakest cut, into parts with ``l`` and ``r`` occurrences: its score is 2,000,000 times ``a`` by
    ``l + r``, rounded down (the first of equal cuts counts). Phrases within a longer one that has ``covered`` per cent
    of their occurrences or more are left out. Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n`` the number of
    words of the language. Null and empty texts have no words; repeated rows count each time; ties go to more
    occurrences, then to the phrase that comes first by its bytes. An empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, least))
    sizes = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    candidates = counts.where("words > 1").select("lang", "phrase", F.split("phrase", " ").alias("split"), "words", F.col("times").alias("a"))

    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), _part(F.col("split"), 1, k).alias("first"), _part(F.col("split"), k + 1, F.lit(LONGEST)).alias("rest")))
    parts = counts.where("words between 1 and 3")
    left, right = (parts.select("lang", F.col("phrase").alias(c), F.col("times").alias(n)) for c, n in (("first", "l"), ("rest", "r")))
    cut = candidates.select("lang", "phrase", "a", F.inline(cuts)).join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)").cast("long")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    places = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part(F.col("split"), at, size))))
    inner = candidates.where("words > 2").select("lang", F.explode(places).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = weakest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
