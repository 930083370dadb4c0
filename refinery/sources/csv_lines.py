"""Tolerant CSV reading from a table of raw lines ``(file, line_no, line)``.

Spark's CSV reader drops or nulls malformed rows depending on which columns are
selected, and treats short rows like long ones. Reading lines as data keeps the
rule explicit: a line with more fields than the header is rejected and
reported, a shorter one is padded with nulls. Fields are split in the JVM with a
quote-aware pattern, so the work stays inside whole-stage code generation.
Quoted fields may hold commas and doubled quotes, but not line breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A comma and one field: a double-quoted value (doubled quotes inside) that ends at a comma or
# with the line, or else anything up to the next comma, stray quotes included. Possessive repetition keeps the matcher's stack flat on long quoted values.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'

# Tokens a tolerant reader takes as missing values.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "<NA>", "#N/A"]


def split_fields(line: Column) -> Column:
    """Array of raw fields of one CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Value of a field: quotes around the whole field removed and doubled quotes undone."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    whole = ~F.replace(inner, F.lit('""'), F.lit("")).contains('"')
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2) & whole
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def null_token(value: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return F.when(~value.isin(list(tokens)), value)


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines with the trailing CR removed, header and empty lines marked, fields split.

    Returns ``file, line_no, line, is_header, fields`` for non-empty lines.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    out = lines.select("file", F.col("line_no").cast("bigint").alias("line_no"), text.alias("line"))
    out = out.where(F.col("line") != "")
    return out.withColumn("is_header", F.col("line_no") == 1).withColumn("fields", split_fields(F.col("line")))


def parse_lines(lines: DataFrame, columns: Sequence[str], header_names: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines into ``columns`` (all text) and a table of rejected lines.

    Each file's first line is its header; fields map to ``columns`` by header
    name (trimmed, case ignored), so files may order or pad their headers
    differently. ``header_names`` gives the expected header spelling of each
    column (default: the column names). Returns ``(rows, rejects)``:
    rows are ``file, line_no, *columns``; rejects are ``file, line_no, fields, line``
    for lines with more fields than ``len(columns)``.
    """
    header_names = [h.strip().lower() for h in (header_names or columns)]
    split = split_lines(lines)
    width = len(columns)
    headers = split.where("is_header").select(
        "file", F.transform("fields", lambda f: F.lower(F.trim(unquote(f)))).alias("header")
    )
    body = split.where(~F.col("is_header")).withColumn("n_fields", F.size("fields"))
    rejects = body.where(F.col("n_fields") > width).select(
        "file", "line_no", F.col("n_fields").cast("int").alias("fields"), "line"
    )
    kept = body.where(F.col("n_fields") <= width).join(headers, "file", "left")
    values = []
    for name, h in zip(columns, header_names):
        pos = F.coalesce(F.array_position("header", F.lit(h)), F.lit(0)).cast("int")
        raw = F.when(pos > 0, F.get(F.col("fields"), pos - 1))
        values.append(null_token(unquote(raw)).alias(name))
    rows = kept.select("file", "line_no", *values)
    return rows, rejects
