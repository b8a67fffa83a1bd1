"""Sources mixed to target weights by a low-discrepancy schedule of equal blocks.

Slot k of the schedule falls at the fractional part of k times the golden
ratio; the sources' shares of the slots cut that line into sources, so every
stretch of the schedule holds the sources in nearly their target shares. A
source's documents, in shuffled order, are one stream of words cut into equal
blocks; a source with smaller blocks gets more slots for the same target. The
source's n-th slot takes its n-th block, and starts over at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.running import running_start
from salesmart.operators.numbering import number_rows
from salesmart.session import fresh_folder

WORD = r"[^\x20\x09-\x0D]+"
# Most words of a block, and least blocks of a source that has as many words. A
# source's share of the mix is right to within a few of its blocks.
BLOCK_WORDS, LEAST_BLOCKS = 128, 32
# Most times that a document may be taken.
REPEATS = 3
# Equal cells of the unit line, by which slots find their source.
CELLS = 1024

# The golden ratio's fraction, and the fraction of its 2^20-fold: slots are
# counted in two digits, so the product keeps its low bits for any slot.
GOLDEN = 0.6180339887498949
GOLDEN_2_20 = 0.607787409740351


def source_targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """(place, source, source_size, target) for every source of ``sizes`` (source, size).

    Sources in order of code points, null last, take ``weights`` in turn and
    share all words by them. A target stops at REPEATS times its source's
    size, and the rest is shared anew among the others: the common level is
    found over the sources in the order in which they reach their limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), F.pmod(F.col("place"), F.lit(len(weights))) + 1)
    limited = (
        totals.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("w", w)
        .withColumn("limit", F.col("source_size") * REPEATS)
    )
    full_first = Window.orderBy(F.col("limit") / F.col("w"), "place")
    earlier = full_first.rowsBetween(Window.unboundedPreceding, -1)
    later = full_first.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum("w").over(later)
    return (
        limited.withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") * F.col("w") <= F.col("limit"), F.struct(F.col("limit") / F.col("w"), "level"))).over(everyone)["level"])
        .select("place", "source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("w")).alias("target"))
    )


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """(slot, place, turn): the source of every slot, and the slot's number from 0 among that source's.

    ``targets`` has place and target; sources get slots in the ratio of their targets.
    """
    spark = targets.sparkSession
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("target").over(Window.partitionBy())
    parts = (
        targets.select("place", "target", F.coalesce(F.sum("target").over(before), F.lit(0.0)).alias("start"), total.alias("total"))
        .where("target > 0")
        .select("place", (F.col("start") / F.col("total")).alias("low"), ((F.col("start") + F.col("target")) / F.col("total")).alias("high"))
        .withColumn("high", F.when(F.col("high") > 1 - 1e-12, 2.0).otherwise(F.col("high")))
        .withColumn("cell", F.explode(F.expr(f"sequence(cast(floor(low * {CELLS}) as int), cast(floor(least(high, 1) * {CELLS}) as int))")))
    )
    point = F.expr(f"((id % 1048576) * {GOLDEN!r}D + (id div 1048576) * {GOLDEN_2_20!r}D) % 1")
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("at", F.floor(F.col("point") * CELLS).cast("int"))
    dealt = points.join(parts, F.col("at") == F.col("cell")).where("point >= low and point < high")
    numbered = number_rows(dealt.select("slot", "place"), ["slot"], "turn", within=["place"])
    return numbered.withColumn("turn", F.col("turn") - 1)


def mix_sources(docs: DataFrame, weights: list[float]) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken.

    size counts the text's words (null: none) and taken the words that the mix
    takes of the document, repeats counted: never over REPEATS times its size.
    An empty text is never taken. Repeated rows count as documents of their
    own. Other columns are ignored. The result only depends on the rows.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "mix-sizes")
    docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).write.parquet(folder)
    sizes = spark.read.parquet(folder)
    blocks = F.expr(f"greatest((source_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}, least(source_size, {LEAST_BLOCKS}))")
    # Read back as a small table, since many steps below use it.
    source_targets(sizes, weights).withColumn("blocks", blocks).write.parquet(f"{folder}-targets")
    targets = spark.read.parquet(f"{folder}-targets")
    # As many slots as the source's target holds of its blocks.
    shares = targets.select("place", F.coalesce(F.try_divide(F.col("target") * F.col("blocks"), "source_size"), F.lit(0.0)).alias("target"))
    slots = math.ceil((shares.agg(F.sum("target")).first()[0] or 0) - 1e-6)

    named = targets.withColumnRenamed("source", "name")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    ordered = rows.where("size > 0").withColumn("_order", F.xxhash64("doc_id", F.lit("mix")))
    # Stored, like the uses below: each step then has a short plan of its own, which keeps the driver small.
    running_start(ordered, "place", "_order", "size", "size", "start").write.parquet(f"{folder}-placed")
    placed = spark.read.parquet(f"{folder}-placed")
    # A source's blocks have ``least`` words, and its first ``longer`` ones another one.
    block_of = lambda word: (
        f"if({word} < longer * (least + 1), {word} div (least + 1), longer + ({word} - longer * (least + 1)) div least)"
    )
    start_of = lambda block: f"({block}) * least + least({block}, longer)"
    parts = (
        placed.withColumns({"least": F.expr("source_size div blocks"), "longer": F.expr("source_size % blocks")})
        .withColumn("block", F.explode(F.expr(f"sequence({block_of('start')}, {block_of('(start + size - 1)')})")))
        .withColumn("words", F.expr(f"least(start + size, {start_of('block + 1')}) - greatest(start, {start_of('block')})"))
        .select("place", "start", "block", "words")
    )
    blocks = targets.select(F.col("place").alias("p"), "blocks")
    (
        schedule(shares, slots)
        .join(blocks, F.col("place") == F.col("p"))
        .where(F.col("turn") < F.col("blocks") * REPEATS)
        .groupBy(F.col("p"), (F.col("turn") % F.col("blocks")).alias("b"))
        .agg(F.count(F.lit(1)).alias("uses"))
        .write.parquet(f"{folder}-uses")
    )
    uses = spark.read.parquet(f"{folder}-uses")
    taken = (
        parts.join(uses, (F.col("place") == F.col("p")) & (F.col("block") == F.col("b")))
        .groupBy(F.col("place").alias("p"), F.col("start").alias("s"))
        .agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    )
    full = placed.join(taken, (F.col("place") == F.col("p")) & (F.col("start") == F.col("s")), "left")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return full.select(*columns, F.coalesce("taken", F.lit(0)).cast("long").alias("taken")).unionByName(
        rows.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: list[float]) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it (to the nearest whole number).

    A source of which no document would be taken even once gives the one that the mix takes most of.
    """
    folder = fresh_folder(docs.sparkSession, "mix-shares")
    (
        mix_sources(docs, weights)
        .groupBy(F.col("doc_id").alias("_id"), "source")
        .agg(F.coalesce(F.try_divide(F.sum("taken"), F.sum("size")), F.lit(0.0)).alias("_share"))
        .where("_share > 0")
        .write.parquet(folder)
    )
    mix = docs.sparkSession.read.parquet(folder)
    most = mix.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("_share", "_id")).alias("_most"))
    chosen = F.when((F.col("_most._share") < 0.5) & F.col("_most._id").eqNullSafe(F.col("_id")), 1)
    copies = (
        mix.join(most, F.col("source").eqNullSafe(F.col("_source")))
        .select("_id", "_source", F.coalesce(chosen, F.round("_share")).cast("int").alias("_copies"))
        .where("_copies > 0")
    )
    same = docs["doc_id"].eqNullSafe(copies["_id"]) & docs["source"].cast("string").eqNullSafe(copies["_source"])
    return (
        docs.join(copies, same)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )
