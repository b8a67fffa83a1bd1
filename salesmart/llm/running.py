"""Running totals over hashed order, without one window for a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Leading bits of the order hash that make a part; each part is a window of its own.
PART_BITS = 12


def running_start(rows: DataFrame, within: str, order: str, ties: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its ``within`` group.

    Rows are ordered by the hash ``order`` (a long), then ``ties``. A group is
    cut into 4096 parts by the hash; parts are summed first and only their
    totals, a table of bounded size per group, are added up in one window.
    ``within`` must not be null.
    """
    cut = rows.withColumn("_part", F.shiftright(order, 64 - PART_BITS))
    totals = cut.groupBy(F.col(within).alias("_g"), F.col("_part").alias("_p")).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_g", "_p", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(within, "_part").orderBy(order, ties).rowsBetween(Window.unboundedPreceding, -1)
    placed = cut.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = placed.join(starts, (F.col(within) == F.col("_g")) & (F.col("_part") == F.col("_p")))
    return joined.select(*rows.columns, (F.col("_start") + F.col("_inside")).cast("long").alias(name))
