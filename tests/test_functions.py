"""Column rules on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions import (
    display_name, format_day, format_money, format_payment_date, name_key, parse_money,
    parse_uk_date, plain_money, sale_type, single_line,
)
from gavel.operators.payments import method_bucket


def one_column(spark, values, dtype=T.StringType()):
    schema = T.StructType([T.StructField("v", dtype, True)])
    return spark.createDataFrame([(v,) for v in values], schema)


DATES = [
    ("03/06/2026", dt.date(2026, 6, 3)),
    ("3/6/2026", dt.date(2026, 6, 3)),
    (" 11/11/2024 ", dt.date(2024, 11, 11)),
    ("21 Aug 2024", dt.date(2024, 8, 21)),
    ("02 October 2024", dt.date(2024, 10, 2)),
    ("1 jun 2025", dt.date(2025, 6, 1)),
    ("9 MAY 2025", dt.date(2025, 5, 9)),
    ("2024-08-24", dt.date(2024, 8, 24)),
    ("20/08/2024 00:00:00", dt.date(2024, 8, 20)),
    ("2024-02-29 13:45:10", dt.date(2024, 2, 29)),
    ("31/02/2026", None),
    ("29/02/2025", None),
    ("tbc", None),
    ("  ", None),
    ("", None),
    (None, None),
    ("3/6/26", None),
    ("1 Sept 2024", None),
    ("13/13/2024", None),
    ("\t03/06/2026", None),
]


def test_parse_uk_date(spark):
    df = one_column(spark, [t for t, _ in DATES])
    got = [r[0] for r in df.select(parse_uk_date(F.col("v"))).collect()]
    assert got == [d for _, d in DATES]


def test_format_day_and_payment_date(spark):
    df = one_column(spark, [dt.datetime(2025, 6, 5), dt.datetime(2025, 6, 20, 21, 5, 59),
                            dt.datetime(2025, 12, 1, 12, 0), dt.datetime(2025, 1, 10, 0, 30), None],
                    T.TimestampNTZType())
    got = [tuple(r) for r in df.select(format_day(F.to_date("v")), format_payment_date(F.col("v"))).collect()]
    assert got == [("05 Jun 2025", "Jun  5 2025 12:00AM"), ("20 Jun 2025", "Jun 20 2025  9:05PM"),
                   ("01 Dec 2025", "Dec  1 2025 12:00PM"), ("10 Jan 2025", "Jan 10 2025 12:30AM"),
                   (None, None)]


MONEY = [
    (Decimal("0.125"), "0.13", "0.13"),
    (Decimal("-0.125"), "-0.13", "-0.13"),
    (Decimal("-0.001"), "0.00", "0.00"),
    (Decimal("0.0049"), "0.00", "0.00"),
    (Decimal("1234.5"), "1,234.50", "1234.50"),
    (Decimal("1234567.125"), "1,234,567.13", "1234567.13"),
    (Decimal("-50"), "-50.00", "-50.00"),
    (None, None, None),
]


def test_format_money(spark):
    df = one_column(spark, [m for m, _, _ in MONEY], T.DecimalType(19, 4))
    got = [tuple(r) for r in df.select(format_money(F.col("v")), plain_money(F.col("v"))).collect()]
    assert got == [(a, b) for _, a, b in MONEY]


def test_parse_money_round_trip(spark):
    df = one_column(spark, [m for m, _, _ in MONEY], T.DecimalType(19, 4))
    back = df.select(F.round("v", 2).alias("want"), parse_money(format_money(F.col("v"))).alias("got"))
    for want, got in back.collect():
        assert want == got
    blanks = one_column(spark, ["", "  ", None]).select(parse_money(F.col("v"))).collect()
    assert [r[0] for r in blanks] == [None, None, None]


def test_parse_money_rejects_text(spark):
    with pytest.raises(Exception):
        one_column(spark, ["12.5x"]).select(parse_money(F.col("v"))).collect()
    lenient = one_column(spark, ["12.5x"]).select(parse_money(F.col("v"), strict=False)).collect()
    assert lenient[0][0] is None


def test_display_name(spark):
    rows = [
        (" Acme Ltd ", None, None, None, "Acme Ltd"),
        ("  ", "Dr", "Ana", "Roe", "Dr Ana Roe"),
        (None, None, "Bo", "Poe", None),
        ("", "Mr", " Al ", "Day", "Mr  Al  Day"),
        ("\tTab Co", "Ms", "X", "Y", "\tTab Co"),
        ("No Break ", None, None, None, "No Break"),
        (None, "Mx", "Zoë", "Ærø", "Mx Zoë Ærø"),
    ]
    df = spark.createDataFrame([r[:4] for r in rows], "c string, t string, f string, s string")
    got = [r[0] for r in df.select(display_name(F.col("c"), F.col("t"), F.col("f"), F.col("s"))).collect()]
    assert got == [r[4] for r in rows]


def test_single_line_and_sale_type(spark):
    df = one_column(spark, ["a\r\nb", "a\nb", "a\rb", "", None, " keep  spaces "])
    got = [r[0] for r in df.select(single_line(F.col("v"))).collect()]
    assert got == ["a b", "ab", "a b", "", None, " keep  spaces "]
    types = one_column(spark, ["CV150625", "cv240226", "Z", " X1", None])
    assert [r[0] for r in types.select(sale_type(F.col("v"))).collect()] == ["CV", "cv", "Z", " X", None]


def test_name_key_folds_case_and_space(spark):
    df = one_column(spark, ["Acme  LTD", "acme\tltd", " ACME Ltd ", "Ärø Co"])
    got = [r[0] for r in df.select(name_key(F.col("v"))).collect()]
    assert got == ["acme ltd", "acme ltd", "acme ltd", "ärø co"]


def test_method_bucket(spark):
    df = one_column(spark, ["bacs", "BACS", " bacs", "Cheque ", "CHEQUE", "chq", "Contra", "XKO",
                            "card", None])
    got = [r[0] for r in df.select(method_bucket(F.col("v"))).collect()]
    assert got == ["other", "other", "other", "cheque", "cheque", "other", "contra", "contra",
                   "other", "none"]


def test_parse_uk_date_strict_and_layouts(spark):
    df = one_column(spark, ["03/06/2026", "  ", None])
    assert [r[0] for r in df.select(parse_uk_date(F.col("v"), strict=True)).collect()] == \
        [dt.date(2026, 6, 3), None, None]
    with pytest.raises(Exception):
        one_column(spark, ["31/02/2026"]).select(parse_uk_date(F.col("v"), strict=True)).collect()
    iso_only = one_column(spark, ["2026-06-03", "03/06/2026"]).select(
        parse_uk_date(F.col("v"), layouts=("yyyy-MM-dd",))).collect()
    assert [r[0] for r in iso_only] == [dt.date(2026, 6, 3), None]
