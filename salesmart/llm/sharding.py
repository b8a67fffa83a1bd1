"""Documents to shards by a weighted hash tree of regions, racks and shards.

At every level each child draws an exponential variate from the hash of the
document's key and the child's name, divided by the child's weight; the
smallest draw wins. A child's chance is its share of the weight, and its draw
depends on nothing else, so after a change rows only enter or leave subtrees
whose weight changed. A new shard opens as a region of its own and therefore
takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.running import running_start


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``number`` names it in results."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int = 16, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards in racks of ``per_rack`` and regions of ``racks`` racks."""
    return [
        Shard(f"region-{i // (per_rack * racks)}", f"rack-{i // per_rack}", i) for i in range(shards)
    ]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a new region."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"region-of-{number}", f"rack-of-{number}", number, weight)]


def _pick(key: Column, options: list[tuple[str, float, Column]]) -> Column:
    """The value of the option with the smallest weighted draw."""
    if len(options) == 1:
        return options[0][2]
    draws = [
        F.struct(
            (-F.ln((F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)) / weight).alias("draw"),
            F.lit(i).alias("i"),
        )
        for i, (name, weight, _) in enumerate(options)
    ]
    won = F.least(*draws)["i"]
    chosen = F.when(won == 0, options[0][2])
    for i, (_, _, value) in enumerate(options[1:], 1):
        chosen = chosen.when(won == i, value)
    return chosen


def _level(shards: Iterable[Shard], name) -> dict[str, list[Shard]]:
    found: dict[str, list[Shard]] = {}
    for s in shards:
        found.setdefault(name(s), []).append(s)
    return found


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number for a key: a region is drawn, then its rack, then the shard. Null is a key too."""
    weight = lambda members: sum(s.weight for s in members)
    regions = []
    for region, in_region in _level(tree, lambda s: s.region).items():
        racks = []
        for rack, in_rack in _level(in_region, lambda s: s.rack).items():
            leaves = [(f"shard {s.number}", s.weight, F.lit(s.number)) for s in in_rack]
            racks.append((f"rack {region}/{rack}", weight(in_rack), _pick(key, leaves)))
        regions.append((f"region {region}", weight(in_region), _pick(key, racks)))
    return _pick(key, regions)


def assign_shards(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    size is the text's UTF-8 bytes plus 1 (1 for a null text, whose text_crc32
    is null). Only doc_id decides the shard, so repeated rows go together; a
    null doc_id is a key like any other. slot numbers a shard's rows from 0
    without gaps, in hashed order. grown_shard is the shard once the tree has
    one more. Other columns are ignored.
    """
    text = F.col("text").cast("string")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
        F.xxhash64("doc_id", "text").alias("_order"),
        F.lit(1).alias("_one"),
    )
    numbered = running_start(rows, "shard", "_order", "doc_id", "_one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
