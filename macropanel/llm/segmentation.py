"""Subword encoding that samples distinct segmentations of a text without replacement, and decoding."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from macropanel.llm.text_arrays import mixed, span_hashes, text_slices, unit_floats

BREAK, BLANK = 0xFF, 0x20  # a byte that UTF-8 never uses parts the texts
SAMPLES, ENCODE_BYTES, BLOCK = 2, 3 << 19, 128
LEAST_MASS = -40.0  # sets with less of the whole chance, as a logarithm, can't win at double precision
SEGMENTATIONS = "array<struct<ids:array<int>,log_prob:double,perturbed:double,log_inclusion:double>>"


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: each id's bytes (empty for control pieces), whether it stands for one raw byte, and its weight."""

    content: tuple[bytes, ...]
    raw: tuple[bool, ...]
    weight: tuple[float, ...]


def load_pieces(model_file: str, sharpness: float = 1.0) -> Pieces:
    """Read a SentencePiece model whose pieces carry blanks only in front.

    A merge vocabulary stores ranks rather than probabilities; a piece of rank ``r`` gets the Zipf weight
    ``-sharpness * log(r + 2)``.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    content, raw, weight = [], [], []
    for i in range(model.vocab_size()):
        name, special = model.id_to_piece(i), model.is_control(i) or model.is_unknown(i)
        raw.append(model.is_byte(i))
        content.append(b"" if special else bytes([int(name[3:5], 16)]) if raw[-1] else name.replace("▁", " ").encode())
        weight.append(-sharpness * float(np.log(2 + (-model.get_score(i) if not special and not raw[-1] else len(raw) + 32_000))))
    return Pieces(tuple(content), tuple(raw), tuple(weight))


@cache
def _automaton(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix tree over the pieces' bytes (next node by node and byte; the id that ends in a node), raw ids, weights."""
    nodes: list[dict[int, int]] = [{}]
    ends = {}
    for i, content in enumerate(pieces.content):
        if content and not pieces.raw[i]:
            at = 0
            for byte in content:
                if byte not in nodes[at]:
                    nodes[at][byte] = len(nodes)
                    nodes.append({})
                at = nodes[at][byte]
            ends[at] = i
    step = np.zeros((len(nodes), 256), dtype=np.int32)
    for at, after in enumerate(nodes):
        step[at, list(after)] = list(after.values())
    final = np.full(len(nodes), -1, dtype=np.int32)
    final[list(ends)] = list(ends.values())
    raw = np.zeros(256, dtype=np.int32)
    for i, is_raw in enumerate(pieces.raw):
        if is_raw:
            raw[pieces.content[i][0]] = i
    return step.ravel(), final, raw, np.array(pieces.weight)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words with the blanks before them; no piece crosses from one to the next."""
    blank, broken = data == BLANK, data == BREAK
    opening = np.concatenate([[True], (blank[1:] & ~blank[:-1]) | broken[:-1]]) & ~broken
    stops = np.append(np.flatnonzero(opening | broken), len(data))
    starts = np.flatnonzero(opening)
    return starts, stops[np.searchsorted(stops, starts, side="right")]


class Lattice:
    """All segmentations of some words: arcs sorted by where they start, with their chance given that place.

    The sums behind the chances run from a word's end backwards, for all words at once.
    """

    def __init__(self, data: np.ndarray, left: np.ndarray, pieces: Pieces):
        """``data`` holds the words, each after a BREAK; ``left`` is the number of bytes to the end of the word."""
        step, final, raw, weight = _automaton(pieces)
        n = len(data)
        place, length = np.flatnonzero(left), 0
        node = np.zeros(len(place), np.int32)
        padded = np.append(data, np.uint8(BREAK))
        starts, lengths, ids = [], [], []
        while len(place):
            node = step[node * 256 + padded[length:][place]]
            alive = np.flatnonzero(node)
            place, node, length = place[alive], node[alive], length + 1
            piece = final[node]
            ended = np.flatnonzero(piece >= 0)
            starts.append(place[ended])
            ids.append(piece[ended])
            lengths.append(length)
        # characters without a piece of their own are spelt in raw bytes
        width = np.zeros(256, dtype=np.int64)
        width[:0x80], width[0xC0:0xE0], width[0xE0:0xF0], width[0xF0:BREAK] = 1, 2, 3, 4
        single = np.zeros(n, dtype=np.int64)
        for size, s in zip(range(1, 5), starts, strict=False):
            single[s] |= 1 << size
        missing = np.flatnonzero((width[data] > 0) & ((single >> width[data]) & 1 == 0))
        sizes = width[data[missing]]
        lone = np.repeat(missing - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        starts.append(lone)
        ids.append(raw[data[lone]])
        lengths.append(1)

        self.count = np.zeros(n, dtype=np.int64)
        slots = []
        for s in starts:
            slots.append(self.count[s])
            self.count[s] += 1
        order = np.flatnonzero(self.count)
        order = order[np.argsort(left[order].astype(np.uint16) if left.max(initial=0) < 65536 else left[order], kind="stable")]
        counts = self.count[order]
        self.first = np.zeros(n, dtype=np.int64)
        self.first[order] = np.cumsum(counts) - counts
        total = int(counts.sum())
        self.piece, self.end = np.empty(total, np.int32), np.empty(total, np.int64)
        for s, slot, size, piece in zip(starts, slots, lengths, ids, strict=True):
            at = self.first[s] + slot
            self.piece[at], self.end[at] = piece, s + size
        self.chance = weight[self.piece]
        self.left = np.append(left, 0)
        mass = np.zeros(n + 1)  # 0 where a word has ended
        bounds = np.append(np.flatnonzero(np.diff(left[order], prepend=-1)), len(order))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            here = order[a:b]
            cuts, times = self.first[here], counts[a:b]
            low, high = cuts[0], cuts[-1] + times[-1]
            value = self.chance[low:high] + mass[self.end[low:high]]
            top = np.maximum.reduceat(value, cuts - low)
            total = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, times)), cuts - low))
            mass[here] = total
            self.chance[low:high] = value - np.repeat(total, times)
        odds = np.exp(self.chance)
        self.running = np.concatenate([[0.0], np.cumsum(odds)])
        self.begin = np.repeat(order, counts)
        # the chance of leaving an arc's start by another arc, as a logarithm
        self.others = np.where(np.repeat(counts, counts) > 1, np.log(np.maximum(1 - odds, 1e-300)), -np.inf)

    def draw(self, places: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """A random arc from each place."""
        first, last = self.first[places], self.first[places] + self.count[places]
        low = self.running[first]
        wanted = low + unit_floats(mixed(seeds)) * (self.running[last] - low)
        arc = first.copy()
        going = np.flatnonzero(last - first > 1)
        while len(going):  # a place has few arcs
            going = going[(self.running[arc[going] + 1] < wanted[going]) & (arc[going] + 1 < last[going])]
            arc[going] += 1
        return arc

    def walk(self, places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Random paths from ``places`` to the ends of their words: all arcs in line, each path's bounds, running sums."""
        steps, going, at = [], np.arange(len(places)), places
        while len(going):
            arc = self.draw(at, seeds[going] + np.uint64(len(steps)))
            steps.append((going, arc))
            ends = self.end[arc]
            more = np.flatnonzero(self.left[ends])
            going, at = going[more], ends[more]
        sizes = np.zeros(len(places) + 1, dtype=np.int64)
        for number, (who, _) in enumerate(steps):
            sizes[who + 1] = number + 1
        bounds = np.cumsum(sizes)
        arcs = np.empty(bounds[-1], dtype=np.int64)
        for number, (who, arc) in enumerate(steps):
            arcs[bounds[who] + number] = arc
        return arcs, bounds, np.concatenate([[0.0], np.cumsum(self.chance[arcs])])


def log_inclusion(lead: float) -> float:
    """The logarithm of 1 - exp(-exp(lead)), which for long texts is far below what a probability can hold."""
    return lead if lead < -30 else float(np.log(-np.expm1(-np.exp(min(lead, 700.0)))))


def sample_paths(lattice: Lattice, words: np.ndarray, drawn: list, first: int, seed: int, samples: int) -> list[tuple]:
    """Up to ``samples`` different segmentations of one text in the order of their Gumbel-perturbed log-probabilities.

    Best-first search: a set of segmentations that share a beginning has a perturbed maximum, drawn below that of
    the set it was cut from. The best set yields its maximising path; what is left of it are the sets that leave
    the path at each of its places. ``words`` are the places of the text's words in the lattice, and ``drawn`` has
    independent random paths through them, this text's beginning at word ``first``. Each result is (arcs,
    log-probability, perturbed value, log-inclusion), the last being the logarithm of the chance to be among the
    results given the first value left out.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    # an open set: perturbed maximum, the arcs it shares, the word and place where it goes on, the arcs barred there
    start = int(words[0]) if len(words) else 0
    sets = [(float(-np.log(rng.standard_exponential())), np.empty(0, np.int64), 0, start, ())]
    found = []
    while sets and len(found) < samples:
        bound, shared, word, at, barred = sets.pop(max(range(len(sets)), key=lambda i: sets[i][0]))
        arcs, bounds, sums = drawn[len(found)]
        own = []
        if barred:
            options = [a for a in range(lattice.first[at], lattice.first[at] + lattice.count[at]) if a not in barred]
            odds = np.cumsum(np.exp(lattice.chance[options] - lattice.chance[options].max()))
            own.append(options[min(int(np.searchsorted(odds, rng.random() * odds[-1])), len(options) - 1)])
            while lattice.left[lattice.end[own[-1]]]:
                here = lattice.end[own[-1:]]
                own.append(int(lattice.draw(here, rng.integers(0, 2**63, 1, dtype=np.uint64))[0]))
        low, high = bounds[first + word + bool(barred)], bounds[first + len(words)]
        path = np.concatenate([shared, np.array(own, dtype=np.int64), arcs[low:high]])
        before = float(lattice.chance[shared].sum())
        found.append((path, before + float(lattice.chance[own].sum() if own else 0) + float(sums[high] - sums[low]), bound))

        most = samples + 1 - len(found)  # more sets can't be reached any more
        leaving: list[tuple[float, int]] = []
        for block in range(len(shared), len(path), BLOCK):
            if before < LEAST_MASS:
                break
            new = path[block : block + BLOCK]
            fresh = lattice.chance[new]
            mass = np.cumsum(fresh) - fresh + before + lattice.others[new]
            if barred and block == len(shared):
                taken = np.exp(lattice.chance[[*barred, new[0]]]).sum()
                mass[0] = before + np.log(max(1 - taken, 1e-300)) if lattice.count[at] > len(barred) + 1 else -np.inf
            value = -np.logaddexp(-bound, np.log(rng.standard_exponential(len(new))) - mass)
            leaving += [(float(value[i]), block + int(i)) for i in np.argsort(-value)[:most] if value[i] > -np.inf]
            before += float(fresh.sum())
        for value, place in sorted(leaving, reverse=True)[:most]:
            out = (*(barred if place == len(shared) else ()), int(path[place]))
            ended = int(np.count_nonzero(lattice.left[lattice.end[path[:place]]] == 0))
            sets.append((value, path[:place], ended, int(lattice.begin[path[place]]), out))
    left = max((s[0] for s in sets), default=-np.inf)
    return [(arcs, p, g, log_inclusion(p - left)) for arcs, p, g in found]


def encode_texts(texts: pa.Array, keys: np.ndarray, pieces: Pieces, samples: int = SAMPLES) -> list[list[tuple]]:
    """Per text: its sampled segmentations as (ids, log-probability, perturbed value, log-inclusion)."""
    out, row = [], 0
    for _, data, offsets in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], limit=ENCODE_BYTES):
        n, full = len(offsets) - 1, np.diff(offsets) > 0
        # every text gets a BREAK before it and, unless empty, a blank
        inserted = np.full(n + full.sum(), BLANK, dtype=np.uint8)
        begins = np.arange(n) + np.cumsum(full) - full
        inserted[begins] = BREAK
        data = np.insert(data, np.repeat(offsets[:-1], 1 + full), inserted)
        starts, ends = _words(data)
        _, one, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        sizes = ends[one] - starts[one] + 1  # with a BREAK before each different word
        heads = np.cumsum(sizes) - sizes
        within = np.arange(sizes.sum()) - np.repeat(heads, sizes)
        distinct = data[np.repeat(starts[one] - 1, sizes) + within]
        distinct[heads] = BREAK
        left = np.repeat(sizes, sizes) - within
        left[heads] = 0
        lattice = Lattice(distinct, left, pieces)

        bounds = np.searchsorted(starts, np.append(offsets[:-1] + begins, len(data)))
        seeds, words = mixed(keys[row : row + n].view(np.uint64)), heads[which] + 1
        local = np.arange(len(starts)) - np.repeat(bounds[:-1], np.diff(bounds))
        per_word = mixed(np.repeat(seeds, np.diff(bounds)) + local.astype(np.uint64))
        drawn = [lattice.walk(words, mixed(per_word + np.uint64(k))) for k in range(samples)]
        for a, b, seed in zip(bounds[:-1].tolist(), bounds[1:].tolist(), seeds.tolist(), strict=True):
            found = sample_paths(lattice, words[a:b], drawn, a, seed, samples)
            out.append([(lattice.piece[arcs], *rest) for arcs, *rest in found])
        row += n
    return out


def decode_ids(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that a segmentation spells; the blank put before every text is taken off."""
    content = pieces.content
    return b"".join([content[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def encoded_columns(texts: pa.Array, keys: pa.Array, pieces: Pieces, samples: int) -> list[pa.Array]:
    """The sampled encodings of some texts as a nested column, and whether each text's first one decodes to it."""
    texts = texts.fill_null("")
    found = encode_texts(texts, keys.to_numpy(zero_copy_only=False), pieces, samples)
    exact = [decode_ids(f[0][0], pieces) == t for f, t in zip(found, texts.to_pylist(), strict=True)]
    flat = [s for f in found for s in f]
    sizes = np.cumsum([0, *(len(s[0]) for s in flat)])
    ids = pa.ListArray.from_arrays(
        pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *(s[0] for s in flat)]))
    )
    numbers = [pa.array([s[i] for s in flat], pa.float64()) for i in (1, 2, 3)]
    rows = pa.StructArray.from_arrays([ids, *numbers], ["ids", "log_prob", "perturbed", "log_inclusion"])
    return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), rows), pa.array(exact, pa.bool_())]


def with_encodings(docs: DataFrame, pieces: Pieces, samples: int = SAMPLES, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``encodings``: ``samples`` different encodings of the whole text, and ``round_trip``.

    Equal ids and texts give equal results. Texts with fewer segmentations give them all; a null or empty text
    has one, without pieces. Rows leave a task slice by slice, so its memory doesn't grow with the batch.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, limit=ENCODE_BYTES):
            columns = encoded_columns(rows.column("text"), rows.column("key"), shared.value, samples)
            yield pa.RecordBatch.from_arrays([rows.column("id"), *columns], [id_col, "encodings", "round_trip"])

    rows = docs.select(F.col(id_col).alias("id"), "text", F.xxhash64(id_col).alias("key"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_col}` {kind}, encodings {SEGMENTATIONS}, round_trip boolean")


def decoded(spark: SparkSession, pieces: Pieces) -> Callable[[Column], Column]:
    """A column function from piece ids to text; null gives null."""
    shared = spark.sparkContext.broadcast(pieces)

    def decode(lists: pa.Array) -> pa.Array:
        rows = (None if x is None else decode_ids(np.array(x, dtype=np.int64), shared.value) for x in lists.to_pylist())
        return pa.array(rows, pa.string())

    return F.arrow_udf(decode, "string")
