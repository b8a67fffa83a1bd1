"""Token sequences in training order, as binary shards of fixed-stride records.

Documents become token ids, cut into sequences of at most ``length`` tokens;
every document ends with the end-of-text token. A keyed Feistel permutation of
(document, piece) numbers gives each sequence its place in the training order.
Every shard holds one range of places, sorted, so reading the shards one after
the other reads the corpus in training order, and the sequence in any slot
lies at a known byte of a known file.

A record is a big-endian header, ``length`` little-endian tokens and a newline:
    doc_id int64, piece uint32, tokens used uint32, ids uint16[length], 0x0A
Unused places hold the end-of-text token.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.hashing import mix

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
HEADER = np.dtype([("doc_id", ">i8"), ("piece", ">u4"), ("used", ">u4")])
NO_ID = -(1 << 63)
# Sequences that a shard holds at most, about.
SHARD_SEQUENCES = 32_768
# Documents are numbered modulo this; equal numbers are told apart by doc_id.
MOST_DOCUMENTS = 1 << 40
LONGEST_TEXT = 1 << 31
# Documents that a task holds as tokens at once.
HELD_DOCUMENTS = 256


@dataclass(frozen=True)
class Layout:
    """How sequences are cut, permuted and dealt to shards."""

    length: int
    seed: int
    first_id: int
    documents: int
    shards: int

    @property
    def pieces(self) -> int:
        return LONGEST_TEXT // self.length + 1

    @property
    def places(self) -> int:
        return self.documents * self.pieces

    @property
    def stride(self) -> int:
        return HEADER.itemsize + 2 * self.length + 1


def permute(numbers: np.ndarray, size: int, seed: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0..size-1: a Feistel network over the next even
    number of bits, walked on until the value falls below ``size``."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Token ids of texts for a rank file; the end-of-text token is the first free id."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        make = lambda pattern: tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.end = len(ranks)
        if self.end >= 1 << 16:
            raise ValueError("records hold ids of 16 bits")
        # Looking ahead only matters where white space runs on, and costs half the speed.
        self.whole, self.plain = make(PATTERN), make(PATTERN.replace(r"|\s+(?!\S)", ""))
        self.run_of_white = re.compile(r"\s\s")

    def encode(self, text: str) -> np.ndarray:
        coder = self.whole if self.run_of_white.search(text) else self.plain
        return np.array([*coder.encode_ordinary(text), self.end], dtype="<u2")


def _records(ranks, layout: Layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, length = Encoder(ranks.value), layout.length
        width = -(-layout.places // layout.shards)
        for batch in (b.slice(i, HELD_DOCUMENTS) for b in batches for i in range(0, b.num_rows, HELD_DOCUMENTS)):
            numbers, heads, rows = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                tokens = encoder.encode(text or "")
                pieces = -(-len(tokens) // length)
                row = np.full(pieces * length, encoder.end, dtype="<u2")
                row[: len(tokens)] = tokens
                rows.append(row)
                # A null doc_id takes the number after the last.
                document = layout.documents - 1 if doc_id is None else (doc_id - layout.first_id) % MOST_DOCUMENTS
                for i in range(pieces):
                    numbers.append(document * layout.pieces + i)
                    heads.append((NO_ID if doc_id is None else doc_id, i, min(length, len(tokens) - i * length)))
            data = np.empty((len(heads), layout.stride), dtype=np.uint8)
            data[:, : HEADER.itemsize] = np.array(heads, dtype=HEADER).view(np.uint8).reshape(len(heads), -1)
            data[:, HEADER.itemsize : -1] = np.concatenate(rows).view(np.uint8).reshape(len(heads), -1)
            data[:, -1] = 10
            places = permute(np.array(numbers, dtype=np.uint64), layout.places, layout.seed)
            for a in range(0, len(heads), 4096):
                part = data[a : a + 4096, :-1]
                ends = np.arange(len(part) + 1, dtype=np.int32) * (layout.stride - 1)
                records = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(part.tobytes())])
                where = places[a : a + 4096]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((where // np.uint64(width)).astype(np.int32)), pa.array(where.astype(np.int64)), records],
                    names=["shard", "place", "record"],
                )

    return run


def write_training_order(docs: DataFrame, folder: str, ranks: dict[bytes, int], length: int = 512, seed: int = 1) -> Layout:
    """Write all texts as shards below ``folder`` (which must not exist yet).

    Every document gives at least one sequence: a null or empty text is just an
    end-of-text token. Repeated rows are written as often as they occur. The
    order depends on the seed and the doc_ids alone. Other columns are ignored.
    Without documents there are no shards.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # A byte-level vocabulary never makes more tokens than there are bytes.
    most = F.coalesce(F.octet_length("text"), F.lit(0)) / F.lit(length) + 1
    low, high, sequences = rows.agg(F.min("doc_id"), F.max("doc_id"), F.sum(most)).first()
    documents = min((high or 0) - (low or 0) + 2, MOST_DOCUMENTS)
    layout = Layout(length, seed, low or 0, documents, max(1, -(-int(sequences or 0) // SHARD_SEQUENCES)))
    if layout.places >= 1 << 63:
        raise ValueError(f"doc_ids spread over {documents} numbers leave no room for sequences of {length} tokens")
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    (
        rows.mapInArrow(_records(sent, layout), "shard int, place long, record binary")
        .repartition("shard")
        .sortWithinPartitions("shard", "place", "record")
        .select("shard", F.col("record").cast("string").alias("value"))
        .write.partitionBy("shard")
        .text(folder)
    )
    return layout


def _headers(layout: Layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"], strict=True):
                data = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, layout.stride)
                heads = data[:, : HEADER.itemsize].copy().view(HEADER).reshape(-1)
                ids = heads["doc_id"].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(data), shard, np.int32)),
                        pa.array(np.arange(len(data), dtype=np.int32)),
                        pa.array(ids, mask=ids == NO_ID),
                        pa.array(heads["piece"].astype(np.int32)),
                        pa.array(heads["used"].astype(np.int32)),
                        pa.array([zlib.crc32(row) for row in data[:, HEADER.itemsize : -1]], pa.int64()),
                    ],
                    names=["shard", "position", "doc_id", "piece", "n_tokens", "tokens_crc32"],
                )

    return run


def read_index(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """One row per sequence, read back from the shards: slot, shard, position, doc_id, piece, n_tokens, tokens_crc32.

    slot numbers all sequences from 0 in training order; the sequence starts at
    byte position * layout.stride of its shard's file. doc_id is null for a
    document without one.
    """
    # Shards are told by their paths, so a folder without any reads as no rows.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.withColumn("shard", F.regexp_extract("path", r"/shard=(\d+)/", 1).cast("int"))
    before = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select(F.col("shard").alias("s"), F.expr(f"length div {layout.stride}").alias("n"))
    starts = sizes.select("s", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rows = files.select("shard", "content").mapInArrow(
        _headers(layout), "shard int, position int, doc_id long, piece int, n_tokens int, tokens_crc32 long"
    )
    return rows.join(starts, F.col("shard") == F.col("s")).select((F.col("start") + F.col("position")).alias("slot"), *rows.columns)
