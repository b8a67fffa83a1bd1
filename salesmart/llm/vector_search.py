"""Exact top-k search by inner product, block by block under upper bounds.

Vectors are dealt to parts, and each part is cut into ranges of alike vectors,
the blocks. A block keeps the largest and smallest value of every component. From
these a query gets an upper bound for each block. It scores blocks in order of
their bounds, through the block's own vectors, and stops when the next bound is
below the k-th best score so far. No vector that belongs to a result is skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 64
# Vectors of a part: more of them in larger tables, so that parts stay few, but never more than fit a task.
PART_VECTORS = (8_192, 262_144)
MOST_PARTS = 1_000
# Queries that one task holds, and that it scores at once.
BAND_QUERIES = 32_768
QUERY_SLICE = 512


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; components that a shorter vector lacks are 0."""
    lists = vectors.combine_chunks()
    counts = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), width))
    out[np.arange(width) < counts[:, None]] = np.asarray(lists.flatten())
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(np.asarray(c.offsets)).max(initial=0)) for t in tables for c in t["vector"].chunks)


def blocks_of(vectors: np.ndarray) -> np.ndarray:
    """An order of the rows that puts vectors with the same strongest components next to each other."""
    size = np.abs(vectors)
    first = size.argmax(axis=1)
    rows = np.arange(len(vectors))
    sign = vectors[rows, first] < 0
    size[rows, first] = -1
    return np.lexsort((size.argmax(axis=1), sign, first))


def best_of(queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """(query row, id, score) of each query's k best vectors, and the share of blocks that were scored.

    A vector with the query's own name is left out. Ties go to the smaller id.
    """
    order = blocks_of(vectors)
    vectors, ids = vectors[order], ids[order]
    cuts = np.arange(0, len(vectors), BLOCK_VECTORS)
    high, low = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    ranked = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), -np.inf)
    top = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    done, step, scored = 0, 1, 0
    while done < len(cuts):
        turn = ranked[:, done : done + step]
        open_ = np.take_along_axis(bounds, turn, axis=1) >= kth[:, None]
        if not open_.any():
            break
        rows, block = np.nonzero(open_)[0], turn[open_]
        by_block = np.argsort(block, kind="stable")
        rows, block = rows[by_block], block[by_block]
        scored += len(rows)
        found = [top]
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(block)) + 1):
            asked, at = rows[part], cuts[block[part[0]]]
            own = ids[at : at + BLOCK_VECTORS]
            scores = queries[asked] @ vectors[at : at + BLOCK_VECTORS].T
            q, v = np.nonzero((scores >= kth[asked][:, None]) & (own != names[asked][:, None]))
            found.append((asked[q], own[v], scores[q, v]))
        who, what, score = (np.concatenate(x) for x in zip(*found, strict=True))
        best = np.lexsort((what, -score, who))
        who, what, score = who[best], what[best], score[best]
        first = np.searchsorted(who, who)
        stays = np.arange(len(who)) - first < k
        top = who[stays], what[stays], score[stays]
        full = np.arange(len(who)) - first == k - 1
        kth[who[full]] = score[full]
        done, step = done + step, 2 * step
    return top, scored / max(1, ranked.size)


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        if len(queries) and len(vectors):
            width = max(1, _width(queries, vectors))
            asked, names = _matrix(queries["vector"], width), queries["query_id"].to_numpy()
            marks = queries["query"].to_numpy()
            held, ids = _matrix(vectors["vector"], width), vectors["vec_id"].to_numpy()
            for a in range(0, len(asked), QUERY_SLICE):
                some = slice(a, a + QUERY_SLICE)
                (who, what, score), _ = best_of(asked[some], names[some], held, ids, k)
                out.append((marks[some][who], names[some][who], what, score.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)]
        return pa.table(columns, names=["query", "query_id", "vec_id", "score"])

    return run


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for every query: query_id, rank, vec_id, score.

    Both tables have (vec_id long, vector array<int>). A query never finds
    rows of its own vec_id; fewer than k others give fewer rows. Ties go to the
    smaller vec_id. Rows with a null id, a null vector or a null component take
    no part; a vector that is shorter than another counts as having zeros at its end.
    Repeated rows of ``vectors`` each count; repeated rows of ``queries`` count once, and
    two vectors under one id are two queries. Scores are exact up to 2^53.
    """
    whole = "vec_id is not null and vector is not null and forall(vector, x -> x is not null)"
    vectors = vectors.select("vec_id", "vector").where(whole)
    queries = queries.select("vec_id", "vector").where(whole).distinct()
    n = vectors.count()
    part = min(max(n // MOST_PARTS, PART_VECTORS[0]), PART_VECTORS[1])
    parts, bands = n // part + 1, queries.count() // BAND_QUERIES + 1
    # Every band of queries meets every part of the vectors once.
    held = (
        vectors.withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)))
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))))
    )
    asked = (
        queries.withColumn("query", F.xxhash64("vec_id", "vector"))
        .withColumnRenamed("vec_id", "query_id")
        .withColumn("band", F.pmod("query", F.lit(bands)).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    )
    found = (
        asked.groupBy("part", "band")
        .cogroup(held.groupBy("part", "band"))
        .applyInArrow(_search(k), "query long, query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def scaled(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with every component x as the integer floor(scale * x).

    An embedding that is null, or holds a null, infinite or not-a-number component, gives a
    null vector; so does one with a component beyond 32-bit integers.
    """
    number = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).try_cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.when(finite, number)
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(F.forall(vector, lambda x: x.isNotNull()), vector).alias("vector"),
    )
