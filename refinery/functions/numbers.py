"""Tolerant parsing of numbers and dates held as text.

``cast`` raises under ANSI mode and accepts ``nan``, ``inf`` and ``1d``; these
helpers accept only plain decimal numbers and real calendar dates, and give
null for anything else, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.text import col_of, strip_ws

# Optional sign, digits, optional fraction: the only numeric text accepted.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def parse_decimal(c) -> Column:
    """Plain decimal number as double; surrounding white space is ignored."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_integral(c) -> Column:
    """Plain decimal number that is integral (``58.0`` counts) as int, else null."""
    d = parse_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def truncate_int(c) -> Column:
    """Plain decimal number truncated toward zero, as int."""
    return parse_decimal(c).try_cast("int")


def round_half_even_int(c) -> Column:
    """Plain decimal number rounded half to even, as int."""
    return F.bround(parse_decimal(c), 0).try_cast("int")


def positive_or_null(c) -> Column:
    c = col_of(c)
    return F.when(c > 0, c)


def parse_date_exact(c, fmt: str = "yyyy-MM-dd", regex: str = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") -> Column:
    """Date only when the whole value has the zero-padded form and names a real day."""
    c = col_of(c)
    return F.when(c.rlike(regex), F.try_to_date(c, fmt))


# Accepted order-date layouts: ISO, slashed ISO, and US month-first.
DATE_LAYOUTS = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
)


def parse_date_any(c, layouts=DATE_LAYOUTS) -> Column:
    """First layout that reads the whole value as a real date, else null."""
    return F.coalesce(*[parse_date_exact(c, fmt, rx) for fmt, rx in layouts])


def parse_date_with_optional_time(c) -> Column:
    """``yyyy-MM-dd`` optionally followed by one space and ``HH:mm:ss``; the time is dropped."""
    c = col_of(c)
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")
    return F.when(ok, F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
