"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A document is the set of its word shingles; its signature has one minimum per
coordinate. Documents are posted under each (coordinate, value) pair, and two
documents whose sets are alike meet under many of these. To find all that meet
``MATCHES`` times, a document needs posting only under its rarest pairs: all
but ``MATCHES - 1`` of those that another document has too. Documents with
fewer such pairs meet nobody often enough, and the most common pairs are
skipped, so a passage that many documents quote brings no crowd together.

Documents that share a posting form families. Within a family, signatures are
compared and every pair with enough matches is confirmed on the full sets.
Equal sets are one member, and a pair is only compared while its members are
not linked yet, so a large group of copies costs few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.hashing import mix, shingle_sets
from salesmart.operators.components import connected_components
from salesmart.session import fresh_folder

# Coordinates of a signature. Two sets of similarity 0.8 agree on fewer than
# MATCHES of them with a probability of 2 in 100 million.
COORDINATES = 64
MATCHES = 32
# Shingles that one task compares at once; a larger family is compared block by block.
BLOCK_SHINGLES = 2_000_000

_random = np.random.Generator(np.random.PCG64(7))
_FLIP = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
_SCALE = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of COORDINATES minima for every set; sets must not be empty."""
    out = np.empty((len(sets), COORDINATES), dtype=np.uint64)
    first = 0
    while first < len(sets):
        end, size = first, 0
        while end < len(sets) and (end == first or size + len(sets[end]) <= 32_768):
            size += len(sets[end])
            end += 1
        hashes = np.concatenate(sets[first:end])
        cuts = np.cumsum([0, *(len(s) for s in sets[first : end - 1])])
        for k in range(COORDINATES):
            out[first:end, k] = np.minimum.reduceat((hashes ^ _FLIP[k]) * _SCALE[k], cuts)
        first = end
    return out


def _prints(sets: list[np.ndarray]) -> np.ndarray:
    """64 bits that stand for each set."""
    with np.errstate(over="ignore"):
        return mix(np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum() for s in sets], np.uint64)).view(np.int64)


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], words)
            full = [s for s in sets if len(s)]
            posts = np.zeros((0, COORDINATES), np.uint64)
            if full:
                posts = mix(signatures(full) + np.arange(COORDINATES, dtype=np.uint64))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * COORDINATES)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["key"],
                    pa.array(sizes),
                    pa.array(_prints(sets), mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(posts.reshape(-1).view(np.int64))),
                ],
                names=["doc_id", "key", "n_shingles", "print", "posts"],
            )

    return run


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) that join all sets which links of at least ``percent`` similarity connect.

    A set is compared with all others that it isn't connected with. Members of
    the largest component need no turn once all others had theirs.
    """
    signs = signatures(sets).astype(np.uint32)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    mine = np.zeros(shingles.max() + 1, dtype=bool)
    component, waiting = np.arange(len(sets)), np.ones(len(sets), dtype=bool)
    links = []
    while True:
        largest = np.bincount(component).argmax()
        turn = np.flatnonzero(waiting & (component != largest))
        if not len(turn):
            return links
        i = turn[0]
        waiting[i] = False
        others = np.flatnonzero(component != component[i])
        near = others[(signs[others] == signs[i]).sum(axis=1) >= MATCHES]
        if not len(near):
            continue
        own = shingles[starts[i] : starts[i] + sizes[i]]
        mine[own] = True
        cuts = np.cumsum(sizes[near]) - sizes[near]
        theirs = shingles[np.arange(sizes[near].sum()) + np.repeat(starts[near] - cuts, sizes[near])]
        both = np.add.reduceat(mine[theirs], cuts, dtype=np.int64)
        mine[own] = False
        near = near[100 * both >= percent * (sizes[i] + sizes[near] - both)]
        joined, first = np.unique(component[near], return_index=True)
        links += [(int(i), int(j)) for j in near[first]]
        component[np.isin(component, joined)] = component[i]


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal keys, from batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _compare(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["family", "block"]):
            prints, first = np.unique(group["print"].to_numpy(), return_index=True)
            texts = group["text"].take(pa.array(first))
            links = link_sets([s for c in texts.chunks for s in shingle_sets(c, words)], percent)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])

    return run


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _families(signed: DataFrame) -> DataFrame:
    """(node, component): distinct sets that may have a near copy, by family."""
    posts = (
        signed.where("print is not null").dropDuplicates(["print"]).select("print", F.explode("posts").alias("post"))
    )
    shared = posts.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = _stored(
        posts.join(shared, "post")
        .groupBy("print")
        .agg(F.array_sort(F.collect_list(F.struct("n", "post"))).alias("by_n"))
        .where(F.size("by_n") >= MATCHES)
        .select("print", F.explode(F.expr(f"slice(by_n, 1, size(by_n) - {MATCHES - 1})")).alias("p"))
        .select("print", F.col("p.post").alias("post")),
        "rarest-posts",
    )
    heads = rarest.groupBy("post").agg(F.min("print").alias("head"))
    return connected_components(rarest.join(heads, "post").select(F.col("print").alias("a"), F.col("head").alias("b")))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every row of ``docs`` as (doc_id, key, n_shingles, first).

    key is the hash of the text. first names the row that stands for the row's near-duplicate group, as
    (without an id, doc_id, key); it is null for a text without words.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    kinds = "doc_id long, key long, n_shingles long, print long, posts array<long>"
    signed = _stored(texts.mapInArrow(_sign(words), kinds), "signatures")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    sets = _stored(
        signed.where("print is not null")
        .groupBy("print")
        .agg(F.min(row).alias("first"), F.min("n_shingles").alias("n_shingles")),
        "sets",
    )

    family = _stored(_families(signed), "families")
    member = sets.join(family, F.col("print") == F.col("node")).select(
        "print", "first", "n_shingles", F.col("component").alias("family")
    )
    blocks = member.groupBy(F.col("family").alias("f")).agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("parts")
    )
    # Parts of a large family meet two by two; a family of one part is one block.
    placed = (
        member.join(blocks, F.col("family") == F.col("f"))
        .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .where("parts = 1 or other <> part")
        .select(
            "print",
            "family",
            F.expr("least(part, other) * parts + greatest(part, other)").alias("block"),
            F.col("first.doc_id").alias("id"),
            F.col("first.key").alias("of"),
        )
    )
    # An id alone doesn't name a text: it may be null, or on several rows.
    rows = (
        placed.join(texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("key")))
        .select("family", "block", "print", "text")
        .repartition("family", "block")
        .sortWithinPartitions("family", "block")
    )
    linked = _stored(connected_components(rows.mapInArrow(_compare(words, percent), "a long, b long")), "groups")

    member = linked.join(sets, F.col("node") == F.col("print")).select("node", "component", "first")
    smallest = member.groupBy(F.col("component").alias("c")).agg(F.min("first").alias("lowest"))
    joined = linked.join(smallest, F.col("component") == F.col("c")).select("node", "lowest")
    named = sets.join(joined, F.col("print") == F.col("node"), "left").select(
        F.col("print").alias("p"), F.coalesce("lowest", "first").alias("first")
    )
    return signed.join(named, F.col("print") == F.col("p"), "left").select("doc_id", "key", "n_shingles", "first")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if 100 * |A & B| >= percent * |A | B| for their
    sets of distinct ``words``-word shingles (A-Z as a-z; white space separates
    words). component_id is the smallest doc_id reachable over links, and kept
    marks that document. A document of fewer words is one shingle; one without
    words, or with a null text, is linked with nothing and kept. Repeated rows
    each give a row, and two texts under one id are told apart. A null doc_id
    never names a component unless all are null; such documents count as kept.
    """
    component = F.coalesce("first.doc_id", "doc_id")
    return _grouped(docs, words, percent).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, unchanged, with one document left of each near-duplicate group.

    The smallest doc_id stays, once, and a document without an id only where no other has one.
    Texts without words stay.
    """
    gone = (
        _grouped(docs, words, percent)
        .where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key"))))
        .select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
        .distinct()
    )
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (
        F.xxhash64(docs["text"].cast("string")) == F.col("_key")
    )
    return docs.join(gone, same, "left_anti").dropDuplicates(["doc_id", "text"])
