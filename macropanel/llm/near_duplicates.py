"""Near duplicates by SimHash fingerprints, found through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from macropanel.llm.golay import codeword_indices
from macropanel.llm.graph import component_roots
from macropanel.llm.scratch import stored
from macropanel.llm.text_arrays import rows_of, text_slices

SEGMENTS = ((42, 22), (21, 21), (0, 21))  # first bit and length; each fits a 23-bit codeword
HASH_SEED = 42
BLOCK = 1 << 16
CROWD = 2048


def text_fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text: bit ``i`` is set when it is set in over half of the shingles' hashes.

    Words are runs of bytes other than ASCII white space, A-Z in lower case. A text with fewer words than
    ``shingle`` has one shingle of all its words; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    firsts, lasts = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(firsts), BLOCK):
        spans = zip(firsts[at : at + BLOCK], lasts[at : at + BLOCK], strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(firsts), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``id_col, fp``: each text's SimHash as a signed 64-bit number; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            whole = data.tobytes()
            found = [text_fingerprint(whole[a:b], shingle) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield rows_of(rows, [id_col], fp=np.array(found, dtype=np.uint64).view(np.int64))

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(compute, f"`{id_col}` {kind}, fp bigint")


def fuzzy_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that fingerprints within 3 bits of each other share one: positions in ``fps``, and keys.

    Three errors over three segments leave either a segment without errors and another with one at most
    (the first exact, the second by codeword), or one error in each (two segments by codeword and the half of
    the third that has no error). Every key fixes at least 33 bits, so few strangers share one.
    """
    parts = [(fps >> np.uint64(at)) & np.uint64((1 << size) - 1) for at, size in SEGMENTS]
    codes = [codeword_indices(p) for p in parts]
    columns = []
    for table, (exact, fuzzy) in enumerate(permutations(range(3), 2)):
        head = np.uint64(table << 40) | parts[exact] << np.uint64(12)
        columns.append(head[:, None] | codes[fuzzy])
    left, right = codes[0], codes[1]
    pairs = np.concatenate([left[:, :1] << np.uint64(12) | right, left[:, 1:] << np.uint64(12) | right[:, :1]], axis=1)
    for table, half in ((6, parts[2] & np.uint64(1023)), (7, parts[2] >> np.uint64(10))):
        columns.append(np.uint64(table << 40) | half[:, None] << np.uint64(24) | pairs)
    keys = np.concatenate(columns, axis=1)
    keys.sort(axis=1)
    fresh = np.ones(keys.shape, dtype=bool)
    fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(fresh)[0], keys[fresh]


def _spanning_links(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together whatever lies within ``distance`` bits in one group; fewer links than members."""
    left, right, waiting = [], [], fps
    frontier: list[np.uint64] = []
    while len(waiting) or frontier:
        if not frontier:
            frontier, waiting = [waiting[0]], waiting[1:]
        head = frontier.pop()
        near = np.bitwise_count(waiting ^ head) <= distance
        if near.any():
            found = waiting[near]
            left.append(np.full(len(found), head))
            right.append(found)
            frontier.extend(found)
            waiting = waiting[~near]
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _verified(keys: np.ndarray, fps: np.ndarray, distance: int, crowd: int, crowded: int | None) -> pa.RecordBatch:
    """Links among the fingerprints of each key; ``keys`` is sorted. Members of a crowded key get a null ``b``."""
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    sizes = np.diff(np.append(firsts, len(keys)))
    pairs = firsts[sizes == 2]
    pairs = pairs[(np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= distance) & (keys[pairs] != crowded)]
    left, right, many = [fps[pairs]], [fps[pairs + 1]], []
    for at, size in _above(firsts, sizes, 0 if keys[0] == crowded else 2):
        group = fps[at : at + size]
        if size > crowd or keys[at] == crowded:
            many.append(group)
        elif size > 2:
            a, b = _spanning_links(group, distance)
            left.append(a)
            right.append(b)
    lone = np.concatenate([np.empty(0, np.uint64), *many])
    a = np.concatenate([*left, lone]).view(np.int64)
    b = np.concatenate([*right, lone]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=np.arange(len(a)) >= len(a) - len(lone))], ["a", "b"])


def _above(firsts: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    return zip(firsts[sizes > least], sizes[sizes > least], strict=True)


def _crowd_links(crowd: DataFrame, distance: int) -> DataFrame:
    """Links within ``distance`` bits among many similar fingerprints, without comparing pairs.

    Two fingerprints are within 3 bits exactly when some value is within 1 bit of one and 2 of the other. So
    each member names the values around it, and all who name a value are tied to the least member within 1 bit.
    """
    near, far = distance // 2, distance - distance // 2

    def ball(radius: int) -> np.ndarray:
        masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
        return np.array(masks, dtype=np.uint64)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks, inner = ball(far), len(ball(near))
        for batch in batches:
            for fp in batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64):
                value = pa.array((masks ^ fp).view(np.int64))
                member = pa.array(np.full(len(masks), fp).view(np.int64))
                yield pa.RecordBatch.from_arrays([value, member, pa.array(np.arange(len(masks)) < inner)], ["value", "fp", "inner"])

    named = crowd.mapInArrow(around, "value bigint, fp bigint, inner boolean")
    heads = named.where("inner").groupBy("value").agg(F.min("fp").alias("head"))
    return named.join(heads, "value").where("fp <> head").select(F.col("fp").alias("a"), F.col("head").alias("b")).distinct()


def fingerprint_links(distinct: DataFrame, distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """``a, b`` links whose components are those of all pairs of ``distinct.fp`` within ``distance`` (up to 3) bits.

    Keys held by more than ``crowd`` different fingerprints are resolved by :func:`_crowd_links`.
    """
    if not 0 <= distance <= 3:
        raise ValueError("Golay keys find distances from 0 to 3")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                fps = batch.column("fp").slice(at, 4096).to_numpy(zero_copy_only=False).view(np.uint64)
                where, keys = fuzzy_keys(fps)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(fps[where].view(np.int64))], ["key", "fp"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps, crowded = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy(zero_copy_only=False)])
            fps = np.concatenate([fps, batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)])
            ready = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if len(keys) - ready > crowd:
                crowded, ready = keys[-1], len(keys)
            if ready:
                yield _verified(keys[:ready], fps[:ready], distance, crowd, crowded)
            keys, fps = keys[ready:], fps[ready:]
        if len(keys):
            yield _verified(keys, fps, distance, crowd, crowded)

    keyed = distinct.select("fp").mapInArrow(emit, "key bigint, fp bigint")
    found = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a bigint, b bigint"))
    crowd_members = found.where("b is null").select(F.col("a").alias("fp")).distinct()
    return found.where("b is not null").union(_crowd_links(crowd_members, distance))


def near_duplicate_components(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", crowd: int = CROWD
) -> DataFrame:
    """``id_col, fp, component_id``: documents whose fingerprints are linked, directly or through others.

    Fingerprints of ``distance`` or fewer differing bits are linked; ``component_id`` is the smallest id of the
    component. Equal fingerprints are handled as one, so copies cost nothing. Null and empty texts share
    fingerprint 0. Repeated ids are allowed; other columns are ignored; an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, id_col, shingle))
    classes = prints.groupBy("fp").agg(F.min(id_col).alias("least"))
    roots = component_roots(fingerprint_links(classes, distance, crowd)).withColumnRenamed("node", "fp")
    rooted = classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    owners = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = rooted.join(owners, "root").select("fp", "component_id")
    return prints.join(labels, "fp").select(id_col, "fp", "component_id")
