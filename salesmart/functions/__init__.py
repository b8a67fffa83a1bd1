"""Column expressions shared by the jobs: calendar attributes and money rules."""
from salesmart.functions.money import (
    divide_or_zero,
    mean,
    percent,
    round_half_even,
    round_half_up,
    sum_or_zero,
)

__all__ = [
    "divide_or_zero",
    "mean",
    "percent",
    "round_half_even",
    "round_half_up",
    "sum_or_zero",
]
