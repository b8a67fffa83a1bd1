"""Connected components of links, by rounds of joins that each shorten all paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesmart.session import fresh_folder


def _stored(edges: DataFrame) -> tuple[DataFrame, int | None]:
    """``edges`` from a table in the shared folder, and a checksum that doesn't depend on their order."""
    seen = Observation()
    folder = fresh_folder(edges.sparkSession, "links")
    total = F.sum(F.xxhash64("a", "b").bitwiseAND(F.lit(0xFFFFFFFF))).alias("total")
    edges.observe(seen, total).write.parquet(folder)
    return edges.sparkSession.read.schema(edges.schema).parquet(folder), seen.get["total"]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node.

    Each round hangs all larger neighbours of a node below the smallest node
    it sees, then does the same for its smaller neighbours, so paths shrink to
    stars in about log(nodes) rounds. A link stays one row throughout. A node
    with very many links only meets partial minima and a join that adaptive
    execution can split. Rounds are stored in the shared folder. Nodes may be of
    any type with an order; null nodes and links of a node to itself give nothing.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, now = _stored(edges)
    before = None
    while now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
        hung = both.where("b > a").join(low, F.col("a") == F.col("n")).select(
            F.col("b").alias("a"), F.least("low", "a").alias("b")
        )
        low = hung.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
        hung = hung.join(low, F.col("a") == F.col("n")).select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")
        )
        before = now
        edges, now = _stored(hung)
    stars = edges.distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )
