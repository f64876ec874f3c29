"""Token files: a corpus as one long sequence of token ids, compressed, with the documents' places in it.

A folder of token files holds records one after the other. Each has the ids and lengths of some whole documents and
their token ids in coded blocks (see ``token_coder``). The files are written and read through Spark, so they can lie
in any store that the cluster reaches.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from macropanel.llm.scratch import stored
from macropanel.llm.text_arrays import text_slices
from macropanel.llm.token_coder import BLOCK_IDS, decode_block, encode_block

RECORD = struct.Struct("<4sqqqqqq")  # mark, part, ids of the part before, documents, index bytes, blocks, bytes of blocks
MARK = b"toks"
TEXT_BYTES = 4 << 20
END_ID = 0
RECORDS_PER_FILE = 16
LONG_PIECE, CACHED_PIECES = 64, 1_000_000
VISIBLE = np.arange(256) - 33 < 94
VISIBLE[:33] = False
# Byte-level vocabularies write visible Latin-1 characters as they are, and other bytes as characters from 256 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(HIDDEN)}

# A space starts a new piece when no white space follows; bytes that may begin other white space count as such.
STARTS_WORD = np.arange(256) > 32
STARTS_WORD[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, piece by piece, and remembers the ids of pieces it met.

    The tokenizer never joins what stands before and after the space that begins a word, a letter and an ASCII character
    other than a letter after it, or visible characters and a line end between them, so texts may be cut there.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes] = {}

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known = {}
        model, others = self.tokenizer.model, []
        for i in new:
            piece = pieces[i]
            if piece[piece[0] == " " :].isalpha():  # one word needs no splitting
                signs = piece.replace(" ", "Ġ") if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_SIGNS)
                found[i] = ids = array("I", [t.id for t in model.tokenize(signs)]).tobytes()
                if len(piece) <= LONG_PIECE:
                    self.known[piece] = ids
            else:
                others.append(i)
        for at in range(0, len(others), 4096):
            part = others[at : at + 4096]
            encoded = self.tokenizer.encode_batch_fast([pieces[i] for i in part], add_special_tokens=False)
            for i, one in zip(part, encoded, strict=True):
                found[i] = ids = array("I", one.ids).tobytes()
                if len(pieces[i]) <= LONG_PIECE:
                    self.known[pieces[i]] = ids
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie end to end in ``data``, ``END_ID`` after each text, and each text's number of ids."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == 32)
        cut[spaces[STARTS_WORD[data[spaces + 1]]]] = True
        letter = (data | 32) - np.uint8(97) < 26
        ended = letter.copy()  # also letters like é, but not the signs × and ÷ among them
        accents = np.flatnonzero(data[:-1] == 0xC3) + 1
        ended[accents] = (data[accents] != 0x97) & (data[accents] != 0xB7)
        cut[1:-1] |= ended[:-1] & ~letter[1:] & (data[1:] < 128)
        lines = np.flatnonzero(data[1:-1] == 10) + 1
        lines = lines[VISIBLE[data[lines - 1]] & VISIBLE[data[lines + 1]]]
        cut[lines] = cut[lines + 1] = True
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        blobs = self._ids_of(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4
        distinct, first = np.frombuffer(b"".join(blobs), dtype=np.uint32), np.cumsum(sizes) - sizes
        which = pieces.indices.to_numpy()
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(first[which] - ends[:-1], counts) + np.arange(ends[-1])
        own = np.diff(ends[np.searchsorted(starts, offsets)])
        out = np.full(len(places) + len(own), END_ID, dtype=np.uint32)
        is_text = np.ones(len(out), dtype=bool)
        is_text[np.cumsum(own + 1) - 1] = False
        out[is_text] = distinct[places]
        return out, own + 1


_ENCODERS: dict[int, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]


def pack_record(part: int, before: int, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray, vocabulary: int) -> bytes:
    """One record: documents with their sizes, and all their ids in blocks."""
    names = doc_ids.cast(pa.int64())
    index = zlib.compress(
        names.fill_null(0).to_numpy().astype("<i8").tobytes() + sizes.astype("<i8").tobytes() + names.is_null().to_numpy(zero_copy_only=False).tobytes(), 1
    )
    blocks = [encode_block(ids[at : at + BLOCK_IDS], vocabulary) for at in range(0, len(ids), BLOCK_IDS)]
    size = sum(map(len, blocks))
    return RECORD.pack(MARK, part, before, len(names), len(index), len(blocks), size) + index + b"".join(blocks)


def unpack_records(data: bytes) -> Iterator[tuple[int, int, pa.Array, np.ndarray, np.ndarray]]:
    """Every record of a file: part, ids of the part before it, document ids, their sizes, and all token ids."""
    view, at = memoryview(data), 0
    while at < len(view):
        mark, part, before, count, size, blocks, total = RECORD.unpack_from(view, at)
        if mark != MARK:
            raise ValueError("this is no token file")
        at += RECORD.size
        index = zlib.decompress(view[at : at + size])
        names, sizes = np.frombuffer(index, "<i8", 2 * count).reshape(2, count)
        missing = np.frombuffer(index, bool, count, 16 * count)
        at += size
        ids, end = [np.empty(0, np.uint32)], at + total
        for _ in range(blocks):
            found, length = decode_block(view[at:end])
            ids.append(found)
            at += length
        yield part, before, pa.array(names, mask=missing), sizes, np.concatenate(ids)
        at = end + 1  # a line end follows each record


def write_token_files(docs: DataFrame, definition: str, path: str, id_col: str = "doc_id") -> None:
    """Write the token ids of all texts into a new folder ``path``, in ascending order of ``id_col`` (an integer).

    ``definition`` is the JSON text of a byte-level tokenizer. Every text ends with ``END_ID``. Null texts count as
    empty; null ids come first, and rows with one id follow each other in an order that their texts decide. Long texts
    are cut into pieces for encoding, so memory grows with the longest text, not with its square.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        names: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def record() -> pa.RecordBatch:
            packed = pack_record(part, before, pa.chunked_array(names).combine_chunks(), np.concatenate(sizes), np.concatenate(ids), encoder.vocabulary)
            return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["record"])

        for rows, data, offsets in text_slices(batches, limit=TEXT_BYTES):
            found, lengths = encoder.encode(data, offsets)
            names.append(rows.column("id"))
            sizes.append(lengths)
            ids.append(found)
            if sum(map(len, ids)) >= BLOCK_IDS - BLOCK_IDS // 8:
                yield record()
                before += sum(map(len, ids))
                names, sizes, ids = [], [], []
        if names:
            yield record()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), "text").repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    # the text format writes the bytes of a value as they are, and a line end
    records = ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of a folder of token files: ``id_col, part, place`` and ``ids`` as little-endian unsigned 32-bit numbers.

    ``place`` counts the ids before the document in its part; parts follow each other in the sequence. A damaged
    block is an error. A folder without documents gives no rows.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for part, before, names, sizes, ids in unpack_records(content.as_py()):
                    ends = np.cumsum(sizes)
                    data = pa.py_buffer(ids.astype("<u4"))
                    bounds = pa.py_buffer(4 * np.append(0, ends).astype(np.int64))
                    texts = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, bounds, data]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [names, pa.array(np.full(len(sizes), part)), pa.array(before + ends - sizes), texts], [id_col, "part", "place", "ids"]
                    )

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(decode, f"`{id_col}` bigint, part bigint, place bigint, ids binary")


def token_summary(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, ids_crc32`` of documents from token files; ``start`` counts all ids before."""
    found = stored(tokens.select(id_col, "part", "place", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row for each task that wrote
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", before.alias("before"))
    return found.join(starts, "part").select(id_col, (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
