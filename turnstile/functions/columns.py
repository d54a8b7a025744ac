"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Day-of-week labels used by the schedule and the forecasts.
WEEKNIGHT = "Weeknight"
OTHER_DAY = "Other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(price_paid: Column | str = "price_paid", discount: Column | str = "discount") -> Column:
    """Ticket revenue: price paid minus discount, each NULL read as 0.

    Never NULL, may be negative and leaves fees out.  The result type is
    ``decimal(19,2)`` like the difference of two ``decimal(18,2)`` values.
    """
    zero = F.lit(0).cast(MONEY)
    return F.coalesce(_col(price_paid), zero) - F.coalesce(_col(discount), zero)


def weekday_index(d: Column | str) -> Column:
    """0 for Monday through 6 for Sunday; NULL for a NULL date."""
    return F.weekday(_col(d))


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday, False otherwise and for a NULL date."""
    return F.coalesce(F.weekday(_col(d)) >= 5, F.lit(False))


def day_type(d: Column | str) -> Column:
    """'Weeknight' for Monday to Thursday, 'Other' otherwise (Friday included)."""
    return F.when(F.weekday(_col(d)) <= 3, F.lit(WEEKNIGHT)).otherwise(F.lit(OTHER_DAY))


def month_key(ts: Column | str) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Ratio of two totals as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def blank_add(a: Column | str, b: Column | str) -> Column:
    """Addition where a blank (NULL) acts as 0, but blank + blank stays blank."""
    a, b = _col(a), _col(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def blank_sub(a: Column | str, b: Column | str) -> Column:
    """Subtraction where a blank (NULL) acts as 0, but blank - blank stays blank."""
    a, b = _col(a), _col(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def zero_if_null(c: Column | str) -> Column:
    """The value, or 0 when NULL."""
    return F.coalesce(_col(c), F.lit(0))


def rows_of(names: list[str], types: list[str], *rows: list[Column]) -> Column:
    """A generator of literal-shaped rows, for ``select(rows_of(...))``.

    Each row is a list of column expressions, cast to ``types`` and named
    ``names``; ``inline`` turns the array of structs into rows.
    """
    structs = [F.struct(*[v.cast(t).alias(n) for v, n, t in zip(row, names, types)]) for row in rows]
    return F.inline(F.array(*structs))
