"""Reusable relational building blocks, each a composition of built-in Spark operators."""

from salesmart.operators.dedup import take_once
from salesmart.operators.first_row import first_rows
from salesmart.operators.numbering import number_rows
from salesmart.operators.spreading import spread_rows

__all__ = ["first_rows", "number_rows", "spread_rows", "take_once"]
