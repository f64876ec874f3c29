"""Removal of long byte strings that an earlier document already has, by prefix-free parsing.

A rolling hash over ``TRIGGER`` bytes parses the texts: the least hash within a string of ``LENGTH`` bytes is its
trigger, so equal strings have equal triggers in whatever text they stand. Consecutive strings with one trigger
form a phrase. Copied text has the same phrases again, so a dictionary of phrases with the first text of each
settles nearly all of it. Phrases that share a trigger but differ, at the borders of copies, go into dictionaries, of
which suffix arrays are built: they bring the strings of all texts into the order of their bytes, so equal ones stand
side by side and are compared as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from macropanel.llm.scratch import stored, stored_in_buckets
from macropanel.llm.text_arrays import RollingHash, text_slices

LENGTH, TRIGGER = 50, 20
POST_BYTES = 2 << 20
STRINGS_AT_ONCE = 1 << 20
PARTS = ("keys", "forms", "owners", "ids", "names")
FOUND = "name bigint, gone binary, open binary"


def trigger_hashes(rolling: RollingHash, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place where a string of ``LENGTH`` bytes starts within one text: the place, and its trigger."""
    least, width, goal = rolling.windows(TRIGGER), 1, LENGTH - TRIGGER + 1
    while width < goal and len(least):
        step = min(width, goal - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    sizes = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    places = np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return places, least[places]


def phrases(places: np.ndarray, triggers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last indices of the runs of neighbouring places with one trigger."""
    firsts = np.flatnonzero((np.diff(triggers, prepend=np.uint64(0)) != 0) | (np.diff(places, prepend=-2) != 1))
    return firsts, np.append(firsts[1:], len(places)) - 1


def compare(keys: np.ndarray, forms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by key, form and text; tell which come after an equal one of a smaller text, and whose key has several forms."""
    order = np.lexsort((texts, forms, keys))
    k, f, t = keys[order], forms[order], texts[order]
    new_key = np.append(True, k[1:] != k[:-1]) if len(k) else np.zeros(0, bool)
    new_form = new_key | (np.append(True, f[1:] != f[:-1]) if len(k) else new_key)
    group = np.cumsum(new_form) - 1
    later = t > t[np.flatnonzero(new_form)][group]
    key = np.cumsum(new_key) - 1
    return order, later, np.bincount(key, weights=new_form)[key] > 1 if len(k) else later


Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _settle(
    entries: DataFrame, collect: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Entries], buckets: int, answer: str
) -> DataFrame:
    """Compare entries of all texts: ``name`` with the values that are ``gone`` or still ``open``, as packed arrays.

    ``collect`` gives a slice's entries as keys, forms, text ids and names. Ids tell which text is
    smaller and may be shared; a name belongs to one text, and is its id where no other text has that. An entry is gone when a smaller text has the
    same key and form, and open when its key has other forms as well; ``answer`` ("keys" or "forms") is what is told
    of it. With "sharing" the form is the text itself, and the lower halves of keys that several texts have are
    told. Entries travel packed, by ranges of the key's
    hash. Within a slice only the first of equal entries goes there, the rest being settled on the spot, so
    however many texts share a passage, its bucket gets one entry from each slice.
    """

    brief = answer == "sharing"

    def packed(bucket: int, keys: np.ndarray, forms: np.ndarray, texts: np.ndarray, names: np.ndarray) -> dict:
        named, at, owners = np.unique(names, return_index=True, return_inverse=True)
        ids = texts[at]
        if brief:  # the bucket and half a hash are enough to look for sharing: a chance match only costs a comparison
            keys = keys.astype(np.uint32)
        forms = b"" if answer != "forms" else forms.tobytes()
        return {
            "bucket": bucket, "keys": keys.tobytes(), "forms": forms, "owners": owners.astype(np.uint16).tobytes(),
            "ids": ids.tobytes(), "names": b"" if np.array_equal(ids, named) else named.tobytes(),
        }

    def unpacked(row: dict) -> Entries:
        keys = np.frombuffer(row["keys"], dtype=np.uint32 if brief else np.uint64).astype(np.uint64)
        owners = np.frombuffer(row["owners"], dtype=np.uint16)
        texts, names = (np.frombuffer(row[c] or row["ids"], dtype=np.int64)[owners] for c in ("ids", "names"))
        if answer == "forms":
            return keys, np.frombuffer(row["forms"], dtype=np.uint64), texts, names
        return keys, texts.view(np.uint64) if brief else np.zeros(len(keys), np.uint64), texts, names

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=POST_BYTES):
            keys, forms, texts, names = collect(rows, data, offsets)
            order, later, several = compare(keys, forms, texts)
            keys, forms, texts, names = (a[order] for a in (keys, forms, texts, names))
            distinct = np.flatnonzero(np.diff(texts, prepend=-1) | np.diff(names, prepend=-1) | np.diff(forms.view(np.int64), prepend=0) | np.diff(keys.view(np.int64), prepend=0))
            keys, forms, texts, names, later, several = (a[distinct] for a in (keys, forms, texts, names, later, several))
            if brief:
                later, sent = several, np.flatnonzero(np.diff(keys.view(np.int64), prepend=~keys[:1].view(np.int64)))
            else:
                sent = np.flatnonzero(~later)
            where = (keys[sent] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(where, np.arange(buckets + 1).astype(np.uint64))
            out = [
                packed(b, keys[part], forms[part], texts[part], names[part])
                for b, part in enumerate(np.split(sent, cuts[1:-1])) if len(part)
            ]
            known = np.flatnonzero(later)
            if len(known):
                spread = int(keys[known[0]] % np.uint64(buckets))
                out.append(packed(-1 - spread, keys[known], forms[known], texts[known], names[known]))
            yield pa.RecordBatch.from_pylist(out, pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in PARTS)]))

    def settle(group: pa.Table) -> pa.Table:
        keys, forms, texts, names = (np.concatenate(a) for a in zip(*map(unpacked, group.to_pylist()), strict=True))
        order, later, several = compare(keys, forms, texts)
        if group.column("bucket")[0].as_py() < 0:
            later, several = np.ones(len(order), bool), np.zeros(len(order), bool)
        value, names = (forms if answer == "forms" else keys)[order], names[order]
        told = np.flatnonzero(later | several)
        told = told[np.argsort(names[told], kind="stable")]
        firsts = np.flatnonzero(np.diff(names[told], prepend=names[told][:1] - 1))
        out = {"name": names[told[firsts]], "gone": [], "open": []}
        for part in np.split(told, firsts[1:]) if len(told) else ():
            out["gone"].append(value[part[later[part]]].tobytes())
            out["open"].append(value[part[~later[part]]].tobytes())
        return pa.table({"name": pa.array(out["name"], pa.int64()), "gone": pa.array(out["gone"], pa.binary()), "open": pa.array(out["open"], pa.binary())})

    return entries.mapInArrow(post, "bucket int, " + ", ".join(f"{n} binary" for n in PARTS)).groupBy("bucket").applyInArrow(settle, FOUND)


def _values(blobs: list[bytes]) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(b, dtype=np.uint64) for b in blobs)]))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.searchsorted(known, values).clip(0, len(known) - 1)] == values


def _by_text(found: DataFrame, *columns: str) -> DataFrame:
    return found.groupBy("name").agg(*(F.collect_list(c).alias(c) for c in columns))


def _known(row: np.ndarray, offsets: np.ndarray, known: Callable[[int], np.ndarray], values: np.ndarray) -> np.ndarray:
    """Which of ``values``, owned by the texts ``row``, are known for their own text."""
    cuts = np.searchsorted(row, np.arange(len(offsets)))
    parts = [_among(values[a:b], known(i)) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
    return np.concatenate([np.zeros(0, bool), *parts])


@dataclass
class Phrases:
    """A slice's phrases: the places of their strings, the first and last of them, text, trigger and content hash."""

    places: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    triggers: np.ndarray
    forms: np.ndarray

    def some(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.places, *(getattr(self, f)[keep] for f in ("first", "last", "row", "triggers", "forms")))


def _phrases(data: np.ndarray, offsets: np.ndarray, wanted: Callable[[int], np.ndarray] | None = None) -> Phrases:
    """The phrases of a slice; with ``wanted``, only those whose trigger's lower half a text wants."""
    places, triggers = trigger_hashes(RollingHash(data), offsets)
    first, last = phrases(places, triggers)
    row = np.searchsorted(offsets, places[first], side="right") - 1
    found = Phrases(places, first, last, row, triggers[first], np.zeros(len(first), np.uint64))
    if wanted is not None:
        found = found.some(_known(row, offsets, wanted, found.triggers & np.uint64(2**32 - 1)))
    whole = data.tobytes()
    spans = zip(places[found.first].tolist(), (places[found.last] + LENGTH).tolist(), strict=True)
    found.forms = np.frombuffer(b"".join(blake2b(whole[a:b], digest_size=8).digest() for a, b in spans), dtype="<u8").astype(np.uint64)
    return found


def suffix_groups(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of a dictionary: ``starts`` in the order of the ``LENGTH`` bytes there, and where new strings begin."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    columns = [eight[starts + at].astype(np.uint64) for at in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
    order = np.lexsort(columns[::-1])
    fresh = np.zeros(len(starts), dtype=bool)
    fresh[:1] = True
    for column in columns:
        ranked = column[order]
        fresh[1:] |= ranked[1:] != ranked[:-1]
    return order, np.flatnonzero(fresh)


def earlier_strings(data: np.ndarray, sizes: np.ndarray, forms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of phrases that also start in a smaller text: phrase, first and last string of each run of them.

    The phrases lie end to end in ``data``. Equal ones, told by ``forms``, stand once in the dictionary, with the
    smallest text that has them; the order of its suffixes brings equal strings together, byte by byte.
    """
    order = np.lexsort((texts, forms))
    new = np.append(True, forms[order][1:] != forms[order][:-1])
    heads = order[new]  # of each phrase the one in the smallest text
    entry = np.empty(len(forms), np.int64)
    entry[order] = np.cumsum(new) - 1
    counts = sizes[heads] - LENGTH + 1
    begin = (np.cumsum(sizes) - sizes)[heads]
    own = np.repeat(np.arange(len(heads)), counts)
    firsts = np.cumsum(counts) - counts
    starts = begin[own] + np.arange(len(own)) - firsts[own]
    ranked, groups = suffix_groups(data, starts)
    least = np.minimum.reduceat(texts[heads][own][ranked], groups)
    smallest = np.empty(len(starts), np.int64)
    smallest[ranked] = np.repeat(least, np.diff(np.append(groups, len(starts))))
    phrase = np.repeat(np.arange(len(forms)), counts[entry])
    at = np.arange(len(phrase)) - np.repeat(np.cumsum(counts[entry]) - counts[entry], counts[entry])
    gone = smallest[firsts[entry][phrase] + at] < texts[phrase]
    joined = gone[1:] & gone[:-1] & (phrase[1:] == phrase[:-1])
    first, last = np.flatnonzero(gone & ~np.append(False, joined)), np.flatnonzero(gone & ~np.append(joined, False))
    return phrase[first], at[first], at[last]


def _compare_strings(entries: DataFrame, buckets: int) -> DataFrame:
    """``name, runs`` of phrases that share a trigger with others: packed content hashes, first and last strings gone."""
    parts = [("keys", "<u8"), ("forms", "<u8"), ("sizes", "<i8"), ("ids", "<i8"), ("names", "<i8"), ("data", "u1")]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=POST_BYTES):
            lists = rows.column("open").to_pylist()
            found = _phrases(data, offsets)
            found = found.some(_known(found.row, offsets, lambda i: _values(lists[i] or []), found.forms))
            ids, names = (rows.column(c).to_numpy(zero_copy_only=False)[found.row] for c in ("text_id", "name"))
            _, once = np.unique(np.stack([found.forms.view(np.int64), names]), axis=1, return_index=True)
            where = ((found.triggers[once] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            once = once[np.argsort(where, kind="stable")]
            where.sort()
            begin, end = found.places[found.first], found.places[found.last] + LENGTH
            out = []
            for part in np.split(once, np.flatnonzero(np.diff(where)) + 1) if len(once) else ():
                texts = np.concatenate([data[a:b] for a, b in zip(begin[part], end[part], strict=True)])
                values = found.triggers[part], found.forms[part], (end - begin)[part], ids[part], names[part], texts
                out.append({n: v.astype(t).tobytes() for (n, t), v in zip(parts, values, strict=True)})
            cuts = where[np.append(0, np.flatnonzero(np.diff(where)) + 1)].tolist() if len(where) else []
            yield pa.RecordBatch.from_pylist(
                [{"bucket": b, **row} for b, row in zip(cuts, out, strict=True)], pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n, _ in parts)])
            )

    def settle(group: pa.Table) -> pa.Table:
        keys, forms, sizes, ids, names, data = (np.frombuffer(b"".join(group.column(n).to_pylist()), t) for n, t in parts)
        order, ends = np.argsort(keys, kind="stable"), np.cumsum(sizes)
        strings = np.cumsum(sizes[order] - LENGTH + 1)
        whole_keys = np.append(np.flatnonzero(np.diff(keys[order])) + 1, len(order))  # equal strings have equal triggers
        found, at = [], 0
        while at < len(order):
            limit = np.searchsorted(strings, (strings[at - 1] if at else 0) + STRINGS_AT_ONCE)
            end = int(whole_keys[np.searchsorted(whole_keys, max(limit, at + 1)).clip(0, len(whole_keys) - 1)])
            part = order[at:end]
            text = np.concatenate([data[ends[i] - sizes[i] : ends[i]] for i in part])
            phrase, first, last = earlier_strings(text, sizes[part], forms[part].astype(np.uint64), ids[part])
            found.append(np.stack([names[part][phrase], forms[part][phrase].view(np.int64), first, last], axis=1))
            at = end
        runs = np.concatenate(found)
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        firsts = np.flatnonzero(np.diff(runs[:, 0], prepend=runs[:1, 0] - 1))
        packed = [part[:, 1:].tobytes() for part in np.split(runs, firsts[1:])] if len(runs) else []
        return pa.table({"name": pa.array(runs[firsts, 0], pa.int64()), "runs": pa.array(packed, pa.binary())})

    schema = "bucket int, " + ", ".join(f"{n} binary" for n, _ in parts)
    return entries.mapInArrow(post, schema).groupBy("bucket").applyInArrow(settle, "name bigint, runs binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove what is gone from each text: ``gone`` has whole phrases, ``runs`` strings within phrases."""
    for batch, data, offsets in text_slices(batches, limit=POST_BYTES):
        found = _phrases(data, offsets)
        known = [_values(x or []) for x in batch.column("gone").to_pylist()]
        whole = _known(found.row, offsets, known.__getitem__, found.forms)
        begin, end = [found.places[found.first[whole]]], [found.places[found.last[whole]] + LENGTH]
        cuts = np.searchsorted(found.row, np.arange(len(offsets)))
        for i, blobs in enumerate(batch.column("runs").to_pylist()):
            runs = np.frombuffer(b"".join(blobs or []), np.int64).reshape(-1, 3)
            forms = found.forms[cuts[i] : cuts[i + 1]].view(np.int64)
            order = np.argsort(forms)
            low, high = (np.searchsorted(forms[order], runs[:, 0], side=s) for s in ("left", "right"))
            which = np.repeat(np.arange(len(runs)), high - low)  # a phrase may come several times
            phrase = order[np.arange(len(which)) - (np.cumsum(high - low) - (high - low))[which] + low[which]]
            start = found.places[found.first[cuts[i] + phrase]]
            begin.append(start + runs[which, 1])
            end.append(start + runs[which, 2] + LENGTH)
        change = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(change, np.concatenate(begin), 1)
        np.add.at(change, np.concatenate(end), -1)
        covered = np.cumsum(change[:-1]) > 0
        out = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            mine = covered[a:b]
            spans = int(np.count_nonzero(np.diff(mine.astype(np.int8), prepend=0) == 1))
            out.append((int(mine.sum()), spans, hashlib.sha256(data[a:b][~mine].tobytes()).hexdigest()))
        removed, spans, digests = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("name"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests)], ["name", "n_removed", "n_spans", "kept"]
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", buckets: int | None = None) -> DataFrame:
    """Cut every byte that is covered by a ``LENGTH``-byte string which also starts in a document with a smaller id.

    Strings lie within one document and are judged on the input. Returns ``id_col, n_bytes, n_removed, n_spans``
    (maximal removed runs) and ``kept_sha256`` of the remaining bytes. Null texts are empty; a null id counts as
    the largest; rows that share an id don't count as smaller than each other.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    rank = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    rows = docs.select(F.col(id_col).alias("id"), rank.alias("rank"), text.alias("text"))
    facts = stored(rows.select(
        "id", "rank", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha"),
        F.xxhash64("text").alias("brief"),
    ))
    firsts = facts.groupBy("sha").agg(F.min("rank").alias("text_id"), F.first("brief").alias("brief"))
    crowded = firsts.groupBy("brief").agg(F.count("*").alias("texts")).where("texts > 1")
    alone = F.col("texts").isNull()  # a text is named by its hash, and by another one if it shares that
    firsts = firsts.join(crowded, "brief", "left").select("sha", "text_id", "brief", alone.alias("alone"), F.when(alone, F.col("brief")).otherwise(F.xxhash64("sha", "brief")).alias("name"))

    def all_triggers(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Entries:
        places, triggers = trigger_hashes(RollingHash(data), offsets)
        first, _ = phrases(places, triggers)
        row = np.searchsorted(offsets, places[first], side="right") - 1
        name = batch.column("name").to_numpy(zero_copy_only=False)[row]
        return triggers[first], name.view(np.uint64), name, name

    def open_forms(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Entries:
        lists = batch.column("shared").to_pylist()
        found = _phrases(data, offsets, lambda i: _values(lists[i] or []))
        ids, names = (batch.column(c).to_numpy(zero_copy_only=False)[found.row] for c in ("text_id", "name"))
        return found.triggers, found.forms, ids, names

    brief = rows.select(F.xxhash64("text").alias("name"), "text")
    shared = _by_text(_settle(brief, all_triggers, buckets, "sharing"), "open", "gone").select(
        F.col("name").alias("brief"), F.concat("open", "gone").alias("shared")
    )
    wanted = firsts.join(shared, "brief")
    same = (F.xxhash64("text") == F.col("brief")) & (F.col("rank") <= F.col("text_id")) & (F.col("alone") | (F.sha2(F.col("text").cast("binary"), 256) == F.col("sha")))
    # the texts are written once, in buckets by name; from here on only answers move to them
    texts = stored_in_buckets(rows.join(wanted, same).select("text_id", "name", "text", "shared"), "name")
    forms = stored(_by_text(_settle(texts, open_forms, buckets, "forms"), "gone", "open"))
    undecided = forms.select("name", "open").where(F.exists("open", lambda b: F.length(b) > 0))
    runs = _compare_strings(texts.select("text_id", "name", "text").join(undecided, "name"), buckets)
    runs = runs.groupBy("name").agg(F.collect_list("runs").alias("runs"))
    gone = forms.select("name", "gone").join(runs, "name", "full").where(F.exists("gone", lambda b: F.length(b) > 0) | F.col("runs").isNotNull())
    results = texts.select("name", "text").join(gone, "name").mapInArrow(
        _cut, "name bigint, n_removed bigint, n_spans bigint, kept string"
    ).dropDuplicates(["name"])  # repeated rows have one result

    known = facts.join(firsts.select("sha", "text_id", "name"), "sha").join(results, "name", "left")
    copy, long = F.col("rank") > F.col("text_id"), F.col("n_bytes") >= LENGTH
    nothing = F.sha2(F.lit("").cast("binary"), 256)

    def pick(copied, found, none):
        return F.when(copy & long, copied).otherwise(F.coalesce(found, none))

    return known.select(
        F.col("id").alias(id_col), "n_bytes",
        pick(F.col("n_bytes"), F.col("n_removed"), F.lit(0)).cast("long").alias("n_removed"),
        pick(F.lit(1), F.col("n_spans"), F.lit(0)).cast("long").alias("n_spans"),
        pick(nothing, F.col("kept"), F.col("sha")).alias("kept_sha256"),
    )
