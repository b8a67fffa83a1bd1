"""Collapse repeated landings of the same feed line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesmart.schemas import LINE_KEY


def take_once(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (source_file, source_row), keeping only ``columns``.

    A file landed twice repeats its rows exactly, so the distinct rows of any
    projection that includes the line key are one row per line. Projecting
    first keeps the deduplicating shuffle as narrow as the job needs; the
    aggregate is a hash aggregate with a map-side partial step, so copies
    that land in the same input split never cross the network.
    """
    keep = list(LINE_KEY)
    for c in columns if columns is not None else lines.columns:
        if c not in keep:
            keep.append(c)
    return lines.select(*keep).distinct()
