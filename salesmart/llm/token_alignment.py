"""Alignment of two tokenizers' tokens, and how often their ids stand for the same text.

Both tokenizers cut the same bytes. Every token points to the token of the
other side that overlaps it and reaches farthest to the right. Following these
pointers with doubled steps takes each token to the last one of its group: the
tokens between two places where both sides end. Ids are linked when they share a group.

Documents are aligned in chunks. A chunk lists the different pairs of ids that
it links once, and its documents refer to that list, so only the lists meet the
counts of the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.training_order import Encoder
from salesmart.session import fresh_folder

# Bytes of text that are aligned at once; a longer text is a chunk of its own.
CHUNK_BYTES = 2 << 20
# Links of a chunk beyond which equal ids of a group are merged before they are paired.
MOST_LINKS = 20_000_000

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "chunk long, steps array<int>, times array<int>, pairs array<long>, documents array<int>"
)


class _Pair:
    """Both tokenizers, with the bytes and the printed form of every id."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        import sentencepiece

        self.a = Encoder(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode()
            for n in names
        ]
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.a_size[i] = len(token)
        self.b_size = np.array([len(x) for x in self.b_bytes])
        self.digits, self.length = _printed(max(len(self.a_size), len(self.b_size)))

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Both sides' ids of each text; none where their bytes differ from a space and the text."""
        full = [i for i, t in enumerate(texts) if t]
        a, b = [np.zeros(0, np.uint16)] * len(texts), [[]] * len(texts)
        for i, ids in zip(full, self.b.encode([texts[i] for i in full], num_threads=1), strict=True):
            if b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + texts[i].encode():
                a[i], b[i] = self.a.encode(" " + texts[i])[:-1], ids
        return a, b


def _printed(ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of every id, with a place left for a separator, and their number."""
    text = [str(i).encode() for i in range(ids)]
    width = len(text[-1]) + 1
    return np.array([t.ljust(width) for t in text]).view(np.uint8).reshape(ids, width), np.array([len(t) for t in text])


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both sides, numbered from 0, from the bytes at which tokens end.

    Both sides cover the same bytes, so the last ends are equal.
    """
    n = len(a_ends)
    # A token of one side reaches into the first token of the other that ends no earlier.
    over_b = np.searchsorted(b_ends, a_ends)
    over_a = np.searchsorted(a_ends, b_ends)
    ends_group = a_ends[over_a] == b_ends
    successor = np.concatenate([n + over_b, np.where(ends_group, n + np.arange(len(b_ends)), over_a)])
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            break
        successor = farther
    number = np.cumsum(ends_group) - 1
    group = number[successor - n]
    return group[:n], group[n:]


def _merged(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id of a group once, and how often it occurs there."""
    key, count = np.unique(group << 32 | ids, return_counts=True)
    return key >> 32, key & 0xFFFFFFFF, count


def linked(a_group, a, b_group, b) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, a << 32 | b, occurrences) for ids that share a group; groups must be in order."""
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    a_times = b_times = None
    if np.bincount(a_group, minlength=groups) @ np.bincount(b_group, minlength=groups) > MOST_LINKS:
        (a_group, a, a_times), (b_group, b, b_times) = _merged(a_group, a), _merged(b_group, b)
    per_group = np.bincount(b_group, minlength=groups)
    first = np.cumsum(per_group) - per_group
    width = per_group[a_group]
    left = np.repeat(np.arange(len(a)), width)
    right = np.arange(len(left)) + np.repeat(first[a_group] - np.cumsum(width) + width, width)
    times = np.ones(len(left), np.int64) if a_times is None else a_times[left] * b_times[right]
    return a_group[left], a[left] << 32 | b[right], times


def _digests(pair: _Pair, a_group, a, b_group, b, group_bounds: np.ndarray) -> list[str]:
    """SHA-256 of `a1,a2|b1;a3|b2,b3` for every document; '' for one without groups."""
    groups = int(group_bounds[-1])
    b_before = np.concatenate([[0], np.cumsum(np.bincount(b_group, minlength=groups))])
    a_before = np.concatenate([[0], np.cumsum(np.bincount(a_group, minlength=groups))])
    ids = np.empty(len(a) + len(b), np.int64)
    separator = np.full(len(ids), ord(","), np.uint8)
    ids[np.arange(len(a)) + b_before[a_group]] = a
    ids[np.arange(len(b)) + a_before[b_group + 1]] = b
    separator[a_before[1:] + b_before[:-1] - 1] = ord("|")
    separator[a_before[1:] + b_before[1:] - 1] = ord(";")
    length = pair.length[ids]
    printed = pair.digits[ids]
    printed[np.arange(len(ids)), length] = separator
    line = printed[np.arange(printed.shape[1]) <= length[:, None]]
    ends = np.concatenate([[0], np.cumsum(length + 1)])[(a_before + b_before)[group_bounds]]
    return [
        hashlib.sha256(line[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:], strict=True)
    ]


def _align_chunk(pair: _Pair, ids: pa.Array, texts: pa.Array, chunk: int) -> pa.RecordBatch:
    """A row per document, then one row that lists the pairs of the chunk."""
    by_a, by_b = pair.encode(texts.to_pylist())
    a = np.concatenate([*by_a, np.zeros(0)]).astype(np.int64)
    b = np.concatenate([*(np.array(ids, np.int64) for ids in by_b), np.zeros(0, np.int64)])
    n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (by_a, by_b))
    a_ends, b_ends = np.cumsum(pair.a_size[a]), np.cumsum(pair.b_size[b])
    a_group, b_group = groups_of(a_ends, b_ends)
    groups = int(a_group[-1]) + 1 if len(a) else 0
    # Documents hold whole groups, since both sides end with the text.
    a_cut = np.cumsum(n_a)
    bounds = np.concatenate([[0], np.where(a_cut > 0, np.append(a_group, 0)[a_cut - 1] + 1, 0)])
    links = np.bincount(a_group, minlength=groups) * np.bincount(b_group, minlength=groups)
    n_links = np.diff(np.concatenate([[0], np.cumsum(links)])[bounds])

    group, pairs, times = linked(a_group, a, b_group, b)
    listed, code = np.unique(pairs, return_inverse=True)
    document = np.searchsorted(bounds, group, "right") - 1
    key = document * len(listed) + code
    if len(times) and times.max() > 1:
        key, place = np.unique(key, return_inverse=True)
        times = np.bincount(place, times).astype(np.int64)
    else:
        key, times = np.unique(key, return_counts=True)
    document, code = np.divmod(key, max(1, len(listed)))
    cuts = np.searchsorted(document, np.arange(len(n_a) + 1)).astype(np.int32)
    # Ascending places in the list, as steps from one to the next.
    steps = np.diff(code, prepend=0)
    starts = cuts[:-1][np.diff(cuts) > 0]
    steps[starts] = code[starts]

    rows = len(n_a)
    none = pa.nulls(1, pa.int64())
    lists = lambda values, kind: pa.ListArray.from_arrays(
        pa.array(np.append(cuts, cuts[-1])), pa.array(values, kind)
    )
    own = lambda values, kind: pa.ListArray.from_arrays(
        pa.array(np.append(np.zeros(rows + 1, np.int32), np.int32(len(values)))), pa.array(values, kind)
    )
    number = lambda values: pa.concat_arrays([pa.array(values, pa.int64()), none])
    return pa.RecordBatch.from_arrays(
        [
            pa.concat_arrays([ids, none]),
            number(n_a),
            number(n_b),
            number(np.diff(bounds)),
            number(n_links),
            pa.array([*_digests(pair, a_group, a, b_group, b, bounds), None], pa.string()),
            pa.array(np.full(rows + 1, chunk)),
            lists(steps, pa.int32()),
            lists(times, pa.int32()),
            own(listed, pa.int64()),
            own(np.bincount(code, minlength=len(listed)), pa.int32()),
        ],
        names=[c.split()[0] for c in ALIGNED.split(", ")],
    )


def _align(tokenizers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, chunk = _Pair(*tokenizers.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"].cast(pa.large_binary())])
            first = 0
            while first < batch.num_rows:
                before = sizes[first - 1] if first else 0
                end = max(first + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, "right")))
                part = batch.slice(first, end - first)
                yield _align_chunk(pair, part["doc_id"], part["text"], chunk)
                first, chunk = end, chunk + 1

    return run


def _weigh(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """n_best and count_sum for the documents of a chunk, from the counts of its pairs."""
    place = counts["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = counts["count"].to_numpy(), counts["best"].to_numpy()
    documents = documents.combine_chunks()
    lists = documents["steps"].combine_chunks()
    cuts = np.asarray(lists.offsets).astype(np.int64)
    steps = np.asarray(lists.flatten()).astype(np.int64)
    times = np.asarray(documents["times"].combine_chunks().flatten()).astype(np.int64)
    cuts = cuts - cuts[0]
    total = np.concatenate([[0], np.cumsum(steps)])
    code = total[1:] - np.repeat(total[cuts[:-1]], np.diff(cuts))
    added = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[cuts])
    out = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    out = out.append_column("n_best", pa.array(added(times * best[code]), pa.int64()))
    out = out.append_column("count_sum", pa.array(added(times * count[code]), pa.int64()))
    return out.append_column("groups_sha256", documents["groups_sha256"])


def align_tokens(docs: DataFrame, ranks: dict[bytes, int], pieces: bytes) -> tuple[DataFrame, DataFrame]:
    """How the tokens of both tokenizers (A and B) line up: (documents, pairs).

    A is a byte-level vocabulary (token bytes to id), B a SentencePiece model (its file's bytes).
    documents has one row per document: doc_id, n_a and n_b tokens, n_groups,
    n_links (pairs of an A and a B token in one group), n_best (links whose B id is the one, or one of
    those, linked with the A id in most documents), count_sum (over the links, the
    number of documents that link their ids) and groups_sha256 (the digest of
    all groups as `a1,a2|b1;a3|b2,b3`). pairs has every linked (a, b) with count, the number of documents.

    Texts are taken with a space in front. A null or empty text, and one whose
    tokens don't give back its bytes, has no tokens: zeros and an empty digest.
    Repeated rows each count as a document.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "aligned-tokens")
    sent = spark.sparkContext.broadcast((ranks, pieces))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(_align(sent), ALIGNED).write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)

    lists = aligned.where("n_a is null").select("chunk", F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    pairs = (
        lists.groupBy(F.col("p.pairs").alias("pair"))
        .agg(F.sum("p.documents").alias("count"))
        .select("pair", F.shiftright("pair", 32).cast("int").alias("a"), F.expr("cast(pair & 4294967295 as int)").alias("b"), "count")
    )
    # An id has at most as many partners as the other vocabulary has ids.
    best = F.max("count").over(Window.partitionBy("a"))
    judged = pairs.withColumn("best", (F.col("count") == best).cast("int")).select("pair", "count", "best")
    wanted = aligned.where("n_a is null").select("chunk", F.posexplode("pairs").alias("place", "wanted"))
    counts = wanted.join(judged, F.col("wanted") == F.col("pair")).select(
        F.col("chunk").alias("of_chunk"), "place", "count", "best"
    )
    documents = (
        aligned.where("n_a is not null")
        .drop("pairs", "documents")
        .groupBy("chunk")
        .cogroup(counts.groupBy("of_chunk"))
        .applyInArrow(
            _weigh,
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
        )
    )
    return documents, pairs.select("a", "b", "count")
