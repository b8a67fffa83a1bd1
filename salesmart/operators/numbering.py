"""Dense 1..n numbering in a sort order, computed in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per numbering bucket: the most rows one window partition may hold.
BUCKET_ROWS = 1 << 20


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    within: Sequence[str] = (),
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``name`` numbering rows 1..n by ascending ``order``.

    ``order`` and ``within`` must be non-null, and ``order`` unique per row
    within each ``within`` group, where numbering restarts; the last order
    column must be integral. A
    global ``row_number`` would move every row into one task. Instead rows
    are cut into buckets of at most ``bucket_rows`` by the leading order
    columns and the integral last column; each bucket is numbered by its own
    window, and a running sum over the small table of bucket sizes gives
    each bucket's offset. The result is deterministic, so a recomputed
    partition after an executor loss gets the same numbers.
    """
    *major, minor = order
    within = list(within)
    bucket = F.expr(f"`{minor}` div {int(bucket_rows)}").alias("_nb")
    cells = [*within, *major, "_nb"]
    tagged = df.withColumn("_nb", bucket)

    sizes = tagged.groupBy(*cells).agg(F.count(F.lit(1)).alias("_ns"))
    before = Window.partitionBy(*within).orderBy(*major, "_nb").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(cells)],
        F.coalesce(F.sum("_ns").over(before), F.lit(0)).alias("_no"),
    )

    in_bucket = Window.partitionBy(*cells).orderBy(minor)
    ranked = tagged.withColumn("_nr", F.row_number().over(in_bucket))
    # Plain equality on the window's own partition columns: the numbered
    # rows are already partitioned by them, so only the small offsets table
    # moves for this join.
    cond = [F.col(c) == F.col(f"_o{i}") for i, c in enumerate(cells)]
    joined = ranked.join(offsets, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_no") + F.col("_nr")).cast("long").alias(name),
    )
