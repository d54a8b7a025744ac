"""Column expressions shared by all operators."""

from turnstile.functions.columns import (
    blank_add,
    blank_sub,
    day_type,
    is_weekend,
    month_key,
    ratio,
    revenue,
    weekday_index,
)

__all__ = [
    "blank_add",
    "blank_sub",
    "day_type",
    "is_weekend",
    "month_key",
    "ratio",
    "revenue",
    "weekday_index",
]
