"""Spread rows over as many tasks as their number asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of the table read, per task.
TASK_ROWS = 100_000


def spread_rows(df: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``df`` with equal ``keys`` in one task, in one task per TASK_ROWS rows of ``source``.

    Adaptive execution merges shuffle partitions by their compressed size, so a
    task may get millions of short rows, and an aggregate holds all of them in memory. With
    the number of tasks fixed by the rows, the memory of one doesn't grow with the table.
    ``source`` is the table that ``df`` is made from; Parquet files know their row counts.
    """
    return df.repartition(source.count() // TASK_ROWS + 1, *keys)
