"""Scalar column expressions.

Everything here builds a ``Column`` from built-in functions, so it stays inside whole-stage
code generation; nothing runs row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots, blanks and keywords resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quoted(name))


def finite(c: Column) -> Column:
    """True when ``c`` is a number that is neither null, NaN nor infinite."""
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def finite_or_null(c: Column) -> Column:
    """``c`` as a double, with NaN and infinities turned into null."""
    return F.when(finite(c), c.cast("double"))


def round_half_even(c: Column, decimals: int) -> Column:
    """Round half to even on the value's shortest decimal form (2.675 -> 2.68).

    ``bround`` rounds the decimal text of a double, not its binary value; NaN and infinities
    pass through unchanged.
    """
    return F.bround(c, decimals)


def interpolate_linear(x0: Column, y0: Column, x1: Column, y1: Column, x: Column) -> Column:
    """y at ``x`` on the line through (x0, y0) and (x1, y1); null when x0 == x1 or a point is missing."""
    return F.when(x1 != x0, y0 + (y1 - y0) * (x - x0) / (x1 - x0))


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equally long arrays of doubles."""
    squares = F.zip_with(a, b, lambda u, v: (u - v) * (u - v))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, s: acc + s))


def similarity(distance: Column) -> Column:
    """The similarity ``1 / (1 + d)`` used as edge weight of neighbour graphs."""
    return F.lit(1.0) / (F.lit(1.0) + distance)


# Strict layouts: two-digit fields, nothing before or after.
_TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_timestamp_strict(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` as a wall-clock TIMESTAMP_NTZ, or null.

    The layout is checked first, so other layouts, blanks and trailing text give null; an
    impossible calendar time (30 February, hour 24, second 60) gives null too.  The value does
    not depend on the session time zone, and formatting it back gives the original text.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIMESTAMP_TEXT, i).cast("int")

    ok = text.rlike(_TIMESTAMP_TEXT) & (part(6) < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def parse_date_strict(text: Column) -> Column:
    """Read ``yyyy-MM-dd`` as a DATE naming a real day, or null (month 13, 30 February, ...)."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
