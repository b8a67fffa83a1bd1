"""Readers and writers: the landed feed, the stored star, CSV extracts and warehouse tables."""

from salesmart.sources.csv_io import read_lines_csv, write_lines_csv
from salesmart.sources.tables import Star, read_feed, read_star, read_table

__all__ = [
    "Star",
    "read_feed",
    "read_lines_csv",
    "read_star",
    "read_table",
    "write_lines_csv",
]
