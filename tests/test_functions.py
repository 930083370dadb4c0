"""Column functions on invented values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from refinery.functions.numbers import (
    parse_date_any,
    parse_date_exact,
    parse_date_with_optional_time,
    parse_decimal,
    parse_integral,
    round_half_even_int,
)
from refinery.functions.text import clean_phone, clean_text, slug_title, strict_email, title_case
from refinery.sources.csv_lines import split_fields, unquote


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_matches_per_letter_run_rule(spark):
    got = one_col(spark, ["o'neil", "MARY-JO", "3rd street", "  ana  maría ", None, "ñandú"], title_case)
    assert got == ["O'Neil", "Mary-Jo", "3Rd Street", "  Ana  María ", None, "Ñandú"]


def test_clean_text_trims_unicode_space_and_nbsp(spark):
    got = one_col(spark, ["  Team X \t", "   ", "", None, "a b"], clean_text)
    assert got == ["Team X", None, None, None, "a b"]


def test_parse_decimal_accepts_only_plain_numbers(spark):
    got = one_col(spark, ["3", " 3.0 ", "-1.5", "nan", "inf", "1e3", "$5", "1,5", "", None, "5."], parse_decimal)
    assert got == [3.0, 3.0, -1.5, None, None, None, None, None, None, None, 5.0]


def test_parse_integral_and_half_even(spark):
    assert one_col(spark, ["58.0", "58.5", "x", "7"], parse_integral) == [58, None, None, 7]
    assert one_col(spark, ["2.5", "3.5", "58.0", "n/a"], round_half_even_int) == [2, 4, 58, None]


def test_dates(spark):
    assert one_col(spark, ["2023-02-28", "2023-02-30", "2023-2-3", "2023-02-28 10:00:00"], parse_date_exact) == [
        dt.date(2023, 2, 28), None, None, None,
    ]
    assert one_col(spark, ["2023/02/28", "02/28/2023", "28/02/2023", "2023-02-28"], parse_date_any) == [
        dt.date(2023, 2, 28), dt.date(2023, 2, 28), None, dt.date(2023, 2, 28),
    ]
    assert one_col(spark, ["2020-05-01 12:30:00", "2020-05-01T12:30:00", "TBD", "2021-02-29"], parse_date_with_optional_time) == [
        dt.date(2020, 5, 1), None, None, None,
    ]


def test_phones_and_strict_email(spark):
    assert one_col(spark, ["555-0100", "12-3", "(555) 123-4567", "+34 600 111 222", None], clean_phone) == [
        "5550100", None, None, None, None,
    ]
    # Made-up addresses for the test.
    assert one_col(spark, [" A.B@Mail.Example ", "a@b", "x y@z.org", None], strict_email) == [
        "a.b@mail.example", None, None, None,
    ]


def test_slug_title(spark):
    assert one_col(spark, ["bifede_liraro", "nopedar_zalo"], slug_title) == ["Bifede Liraro", "Nopedar Zalo"]


def test_csv_field_split_respects_quotes(spark):
    rows = one_col(spark, ['1,"Doe, Jane","say ""hi""",,x', "a,b", ""], lambda c: F.transform(split_fields(c), unquote))
    assert rows[0] == ["1", "Doe, Jane", 'say "hi"', "", "x"]
    assert rows[1] == ["a", "b"]
    assert rows[2] == [""]


def test_split_fields_of_hard_lines(spark):
    long, doubled = "x" * 100_000, 'y""' * 5_000
    lines = [",b,c", ",,", '"",b', f'"{long}",z', f'1,"{doubled}",z', '"open,b']
    rows = one_col(spark, lines, lambda c: F.transform(split_fields(c), unquote))
    assert rows == [["", "b", "c"], ["", "", ""], ["", "b"], [long, "z"], ["1", 'y"' * 5_000, "z"], ['"open', "b"]]
