"""Phrases, periodic runs and token files against brute-force versions and round trips, odd rows included."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from macropanel.llm.collocations import Words, _cells, _frequent_cells, collocations
from macropanel.llm.periodic_runs import periodic_runs, run_summary, runs_of
from macropanel.llm.text_arrays import span_hashes, text_slices
from macropanel.llm.token_coder import decode_block, encode_block
from macropanel.llm.token_files import read_token_files, token_summary, write_token_files
from macropanel.session import ship_package

SCHEMA = "doc_id bigint, text string, lang string, ids int, words int, phrase string, part int, times int, runs int, record int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with frequent phrases, repetitions, nulls, repeated rows, shared and missing ids, and a long text."""
    rng = random.Random(2)
    words = "the The cat sat on a mat of New York city and 3.5 é ß 中文 x".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) + rng.choice(["", ".", "\n", "\tb  c", "; ", "!?"]) for _ in range(300)]
    texts += ["new york city"] * 40 + [None, "", " \n ", "a", "<|endoftext|> it's", "ab " * 900, "z" * 5000, " ".join(rng.choices(words, k=20000))]
    ids = [*range(len(texts) - 3), 5, None, None]
    return [(i, t, rng.choice(["en", "fr", None]), 1, 2, "p", 3, 4, 5, 6) for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    ship_package(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def counted_collocations(rows, least, top):
    """By brute force over all phrases of a language."""
    found, sizes, out = defaultdict(Counter), Counter(), []
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, times in found.items():
        phrases = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * times[p[i : i + k]]}
        scored = []
        for p in phrases.keys() - inner:
            score, k = min((2_000_000 * times[p] // (times[p[:k]] + times[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -times[p], " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("least", "top"), [(30, 2000), (2, 50)])
def test_collocations_equal_brute_force(docs, rows, least, top):
    got = sorted(map(tuple, collocations(docs, least, top).collect()))
    assert got == counted_collocations(rows, least, top) and len(got) > 20


def test_words_that_name_languages_are_told_apart(spark):
    ship_package(spark)
    rng = random.Random(4)  # made-up texts
    rows = [(i, " ".join(rng.choices(["en", "fr", "und", "x"], k=40)), rng.choice(["en", "fr", None])) for i in range(60)]
    got = collocations(spark.createDataFrame(rows, "doc_id int, text string, lang string").coalesce(1)).collect()
    assert sorted(map(tuple, got)) == counted_collocations(rows, 30, 2000) and len(got) > 10


def test_phrase_filter_grows_with_frequent_phrases_alone(spark):
    ship_package(spark)
    texts = [(" ".join(f"w{n * 300 + i}" for i in range(300)) + ". New York",) for n in range(1000)]  # made-up rare words
    often = _frequent_cells(spark.createDataFrame(texts, "text string").selectExpr("'en' lang", "text").repartition(3), 30)
    rows = pa.RecordBatch.from_pylist([{"lang": "en", "text": texts[0][0]}])
    [(_, data, offsets)] = text_slices(iter([rows]))
    words = Words(rows, data, offsets)
    held = [often.holds(_cells(h[fits])) for h, fits in zip(words.hashes, words.fits, strict=True)]
    assert [int(h.sum()) for h in held] == [2, 1, 0, 0] and held[0][-2:].all() and held[1][-1]
    assert len(often.packed) == 2 << 20


def runs_by_comparison(words):
    """Every longest stretch with each period, without those that have a smaller one."""
    out, n = [], len(words)
    for period in range(1, n // 4 + 1):
        same = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                stretch = words[start : i + period]
                if len(stretch) >= max(6, 4 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    out.append((start, len(stretch), period))
                start = i + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng, total = random.Random(1), 0
    for _ in range(60):
        texts = [[], [1], [2] * 5, [3] * 6]
        for _ in range(5):
            words = []
            while len(words) < rng.randint(0, 200):
                unit = [rng.randint(0, 3) for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 20, 31]))]
                unit = unit * rng.choice([1, 1, 3]) + unit[:1]
                words += unit * rng.choice([1, 1, 2, 4, 6]) + unit[: rng.randint(0, len(unit))] + [rng.randint(0, 30)]
            texts.append(words)
        bounds = np.cumsum([0, *map(len, texts)])
        got = runs_of(np.array([w for t in texts for w in t], dtype=np.int64), bounds)
        want = [(i, *run) for i, t in enumerate(texts) for run in runs_by_comparison(t)]
        assert list(map(tuple, got.tolist())) == want
        total += len(want)
    assert total > 300


def test_runs_of_texts(docs, rows):
    short = [r for r in rows if len(r[1] or "") < 5000]
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows)
    results = Counter((r.doc_id, tuple(tuple(x) for x in r.runs), r.collapsed) for r in got)
    for doc_id, text, *_ in short:
        words = re.findall("[^ \t-\r]+", text or "")
        runs = runs_by_comparison(words)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert results[doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in again)]
    assert (1, 0, 900, 1, 900_000) in {tuple(r[1:6]) for r in run_summary(periodic_runs(docs)).collect()}


def test_id_blocks_come_back():
    rng = np.random.default_rng(0)
    for count in (0, 1, 255, 257, 5000, 70_000):
        for ids in (rng.integers(0, 50_000, count), np.zeros(count, int), rng.zipf(1.2, count) % 50_000, np.arange(count) % 7):
            block = encode_block(ids, 50_000)
            back, size = decode_block(memoryview(block + b"more"))
            assert size == len(block) and (back == ids).all()
    damaged = bytearray(encode_block(rng.integers(0, 50_000, 5000), 50_000))
    damaged[len(damaged) // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_block(memoryview(bytes(damaged)))
    assert len(encode_block(np.arange(70_000) % 7, 50_000)) < 20_000


def test_token_files_hold_all_ids_in_order(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    write_token_files(docs, definition, f"{tmp_path}/tokens")
    tokens = read_token_files(spark, f"{tmp_path}/tokens")
    want = {}
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        want.setdefault(doc_id, []).append(ids)
    got = {}
    for row in tokens.collect():
        got.setdefault(row.doc_id, []).append(bytes(row.ids))
    assert {i: sorted(t) for i, t in got.items()} == {i: sorted(t) for i, t in want.items()}
    at = 0
    for row in sorted(token_summary(tokens).collect(), key=lambda r: r.start):
        assert row.start == at and row.ids_crc32 in {zlib.crc32(ids) for ids in want[row.doc_id]}
        at += row.n_tokens
    order = [r.doc_id for r in sorted(token_summary(tokens).collect(), key=lambda r: r.start)]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    assert collocations(none).count() == 0 and periodic_runs(none).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_files(none, file.read(), f"{tmp_path}/tokens")
    assert token_summary(read_token_files(spark, f"{tmp_path}/tokens")).count() == 0


def test_crafted_words_have_different_hashes():
    """Two made-up words of 1,024 bytes that every polynomial hash modulo a power of two takes for equal."""
    one = np.array([bin(i).count("1") % 2 for i in range(1024)], dtype=np.uint8) + 97
    words = np.concatenate([one, 195 - one])
    left, right = span_hashes(words, np.array([0, 1024]), np.array([1024, 2048]))
    assert left != right
    short = np.frombuffer(b"abcdefgh\0abcdefgh", np.uint8)
    assert len(set(span_hashes(short, np.array([0, 0, 9, 8]), np.array([8, 9, 17, 9])).tolist())) == 3
