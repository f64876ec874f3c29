"""Cell and text parsers on small hand-made rows, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from macropanel.functions.parsing import (
    WHITE_SPACE, decimal_number, fiscal_year_label, is_blank, parse_bps, parse_last_date, parse_meeting_date, parse_month,
    parse_rate, strip_ws,
)


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_bps(spark):
    got = one_column(spark, ["(+)25", "(-) 50", "+25", "-25", "40", "(+) 25", None, "", "P", "nan", "see note", "(+)x", "-"], parse_bps)
    assert got == [25.0, -50.0, 25.0, -25.0, 40.0, 25.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_parse_month(spark):
    got = one_column(spark, ["JAN-2013", "Jan-2013", " feb-2014 ", "January-2013", "Sept-2013", "13-2013", None], parse_month)
    assert got == [dt.date(2013, 1, 1), dt.date(2013, 1, 1), dt.date(2014, 2, 1), None, None, None, None]


def test_parse_meeting_date(spark):
    got = one_column(spark, ["2016-10-04", "05/02/2017", "Feb 5, 2017", "feb 5, 2017", "42645", "2021-02-30", "see note", None], parse_meeting_date)
    assert got == [dt.date(2016, 10, 4), dt.date(2017, 2, 5), dt.date(2017, 2, 5), dt.date(2017, 2, 5), dt.date(2016, 10, 2), None, None, None]


def test_decimal_and_rate(spark):
    assert one_column(spark, [" 104.6 ", "105.2*", "NA", "--", "n.a.", "1.5d", None], decimal_number) == [104.6, None, None, None, None, None, None]
    assert one_column(spark, ["6.25", " 6.50 %", "6 .5", "x", None], parse_rate) == [6.25, 6.5, 6.5, None, None]


def test_blank_cells(spark):
    assert one_column(spark, [None, "", " \t", " ", "x"], is_blank) == [True, True, True, True, False]


def test_parse_last_date(spark):
    texts = [
        "Minutes of the Policy Committee Meeting March 24, 26 and 27, 2020",
        "Meeting September 29, 30 and October 1, 2025",
        "Meeting July 30 to August 1, 2018",
        "Meeting February 30, 2021",
        "Meeting April 2022",
        "Meeting (corrigendum)",
        "Meeting october 3, 2017",
    ]
    got = one_column(spark, texts, parse_last_date)
    assert got == [dt.date(2020, 3, 27), dt.date(2025, 9, 30), dt.date(2018, 7, 30), None, None, None, None]


def test_fiscal_year(spark):
    got = one_column(spark, [dt.date(2020, 3, 31), dt.date(2020, 4, 1)], fiscal_year_label, "date")
    assert got == ["2019-2020", "2020-2021"]


def test_strip_ws_trims_what_unicode_white_space_matches(spark):
    # every character of the basic plane (surrogates aside) on both sides of a letter
    chars = spark.range(0, 0x10000).filter((F.col("id") < 0xD800) | (F.col("id") > 0xDFFF))
    chars = chars.select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    text = F.concat(F.col("c"), F.col("c"), F.lit("x"), F.col("c"))
    by_regex = F.regexp_replace(text, r"(?U)^[\s\u00a0\ufeff]+|[\s\u00a0\ufeff]+$", "")
    assert chars.filter(~strip_ws(text).eqNullSafe(by_regex)).count() == 0
    assert chars.filter(strip_ws(text) == F.lit("x")).count() == len(WHITE_SPACE)
