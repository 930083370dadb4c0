"""String column expressions used by every cleaning step.

All functions take and return ``Column`` objects and compile to built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Leading or trailing Unicode white space (no-break spaces included).
_EDGE_WS = r"(?U)^\s+|\s+\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; ``trim`` only removes spaces."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def clean_text(c, nbsp: bool = True) -> Column:
    """Trimmed text with inner no-break spaces turned into spaces; empty becomes null.

    Case is kept, so ``'Team X '`` and ``'team x'`` stay different values.
    """
    c = col_of(c)
    if nbsp:
        c = F.translate(c, NBSP, " ")
    return F.nullif(strip_ws(c), F.lit(""))


def title_case(c) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``o'neil`` becomes ``O'Neil``, ``mary-jo`` ``Mary-Jo`` and ``3rd`` ``3Rd``.
    Spark's ``initcap`` only splits on spaces, so it is applied to each run of
    letters separately.
    """
    c = col_of(c)
    parts = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.array_join(F.transform(parts, lambda p: F.initcap(p)), "")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(titled)


def normalize_email(c) -> Column:
    """Trimmed and lower-cased address; invalid addresses are kept as they are."""
    return F.lower(strip_ws(c))


def canonicalize(c, aliases: dict[str, str]) -> Column:
    """Replace whole values found in ``aliases``; other values pass unchanged."""
    c = col_of(c)
    if not aliases:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def clean_phone(c, lo: int = 7, hi: int = 15) -> Column:
    """Phone with spaces and hyphens removed, kept only when it is lo..hi digits."""
    digits = F.translate(col_of(c), " -", "")
    return F.when(digits.rlike(rf"^[0-9]{{{lo},{hi}}}$"), digits)


def phone_is_invalid(c) -> Column:
    """Missing, or not all digits once spaces and hyphens are removed (no length rule)."""
    digits = F.translate(col_of(c), " -", "")
    return F.coalesce(~digits.rlike(r"^[0-9]+$"), F.lit(True))


def email_is_invalid(c) -> Column:
    """Missing, or without an ``@`` sign."""
    return F.coalesce(~col_of(c).contains("@"), F.lit(True))


STRICT_EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


def strict_email(c) -> Column:
    """Trimmed, lower-cased address when it wholly matches local@domain.tld, else null."""
    e = normalize_email(c)
    return F.when(e.rlike(STRICT_EMAIL), e)


def strict_phone(c, lo: int = 7, hi: int = 15) -> Column:
    """Phone with every non-digit removed, kept when lo..hi digits remain."""
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return F.when(digits.rlike(rf"^[0-9]{{{lo},{hi}}}$"), digits)


def normalize_line_ends(c) -> Column:
    """CR LF and lone CR become LF, and U+FFFD replacement characters are removed."""
    return F.regexp_replace(F.regexp_replace(col_of(c), "\r\n?", "\n"), "\ufffd", "")


def slug_title(c) -> Column:
    """Underscores as spaces, then title case: ``mary_jo`` gives ``Mary Jo``."""
    return title_case(F.translate(col_of(c), "_", " "))


def last_path_segment(c) -> Column:
    """Last non-empty ``/``-separated segment of a path or URL."""
    return F.regexp_extract(col_of(c), r"([^/]+)/*$", 1)
