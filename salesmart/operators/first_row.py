"""First row per key in a given order, without windows over the key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each key, the ``order`` and ``values`` columns of its first row.

    ``order`` must be non-null and unique within a key. The row is chosen by
    the minimum of a struct that leads with the order columns, which is an
    ordinary aggregate: each task reduces its rows to one per key before the
    shuffle, so a key holding a third of the input costs one row per task,
    not a third of the data in one task. Values are carried unchanged, nulls
    included.

    An ``order`` of one number needs no sort: rows are first reduced to the
    distinct ``values`` of each key, of which there are few, by a hash aggregate.
    """
    if len(order) == 1:
        df = df.groupBy(*keys, *values).agg(F.min(order[0]).alias(order[0]))
    packed = F.struct(*[F.col(c) for c in [*order, *values]])
    firsts = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return firsts.select(
        *keys, *[F.col("_first").getField(c).alias(c) for c in [*order, *values]]
    )
