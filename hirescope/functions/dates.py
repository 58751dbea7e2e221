"""Calendar parts, month arithmetic and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(ts: Column) -> tuple[Column, Column, Column]:
    """Year, month and "yyyy-MM" of a wall-clock timestamp; NULL stays NULL."""
    return F.year(ts), F.month(ts), F.date_format(ts, "yyyy-MM")


def month_index(year_month: Column) -> Column:
    """A "yyyy-MM" key as a month count (year * 12 + month - 1), so that
    consecutive calendar months differ by exactly one."""
    y = F.substring(year_month, 1, 4).try_cast("int")
    m = F.substring(year_month, 6, 2).try_cast("int")
    return y * 12 + m - 1


def month_from_index(idx: Column) -> Column:
    """Inverse of :func:`month_index`."""
    y = F.floor(idx / 12).cast("int")
    m = (idx - y * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", y, m)


def exact_share(part: Column, whole: Column, places: int = 4) -> Column:
    """part / whole rounded half-up to ``places`` decimals from the exact fraction.

    Integer arithmetic avoids the error of rounding a binary double.
    """
    scale = 10 ** places
    num = part.cast("long") * (2 * scale) + whole.cast("long")
    den = whole.cast("long") * 2
    # num - pmod(num, den) is a multiple of den, so the division is exact.
    quotient = (num - F.pmod(num, den)) / den
    return F.when(whole > 0, quotient / F.lit(float(scale)))
