"""Quarantine tables: rows set aside with the reason they were rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.feed import quarantined_lines
from salesmart.session import fresh_folder


def write_line_quarantine(
    spark: SparkSession,
    order_lines: DataFrame,
    extract_files: DataFrame,
    path: str | None = None,
) -> str:
    """Write invalid landed lines, once each and with their broken rules, as Parquet.

    Returns the folder written; a fresh folder under the session's
    checkpoint folder when none is given.
    """
    path = path or fresh_folder(spark, "line-quarantine")
    quarantined_lines(order_lines, extract_files).write.mode("errorifexists").parquet(path)
    return path


def write_quarantine(spark: SparkSession, rows: DataFrame, name: str, path: str | None = None) -> str:
    """Write any set of rejected rows as a Parquet quarantine table."""
    path = path or fresh_folder(spark, f"{name}-quarantine")
    rows.write.mode("errorifexists").parquet(path)
    return path
