"""Text and number parsing rules on single values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profitscope.functions.numeric import round_half_even, to_decimal
from profitscope.functions.text import extract_project_code, parse_amount, truncate_name, week_label

CODES = [
    ("GS2400001-SZ03改造 fit-out", "GS2400001-SZ03改造"),
    ("Office GS240001-BJ01 Office", "GS240001-BJ01"),
    ("gs240001-bj01", None),
    ("ISS１２3-ab_c d", "ISS１２3-ab_c"),
    ("DS240000016-CD01", None),
    ("XGS12- x", "GS12-"),
    ("no code here", None),
    (None, None),
]

AMOUNTS = [
    ("10", 10.0), (" 3.5 ", 3.5), ("1e1", 10.0), ("-2", -2.0), ("1,5", 0.0), ("12d", 0.0), ("NaN", 0.0),
    ("n/a", 0.0), ("", 0.0), ("   ", 0.0), (None, 0.0), ("７.5", 0.0), ("8h", 0.0), ("¥1102205", 0.0),
    ("2.246e+06", 2246000.0), ("574,289", 0.0), ("  148871 ", 148871.0), ("TBD", 0.0), ("待定", 0.0),
    ("—", 0.0), (".5", 0.5), ("+4", 4.0),
    ("6\n", 6.0), ("7\u2028", 7.0), ("\u3000 8\u00a0", 8.0), ("9\n9", 0.0),
]


def test_project_codes(spark):
    df = spark.createDataFrame([(t,) for t, _ in CODES], "t string")
    got = [r[0] for r in df.select(extract_project_code(F.col("t"))).collect()]
    assert got == [c for _, c in CODES]


def test_amounts(spark):
    df = spark.createDataFrame([(t,) for t, _ in AMOUNTS], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [v for _, v in AMOUNTS]


def test_week_labels(spark):
    texts = ["7/1-7/7", "2024/9/30-10/6", "第13周", "12/23 - 12/29", None, "09/02-09/08"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(week_label(F.col("t"))).collect()] == ["7/1", "2024/9", None, "12/23", None, "09/02"]


def test_truncate_names(spark):
    names = ["a" * 50, "b" * 51, None, "短" * 60]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(truncate_name(F.col("n"), 50)).collect()]
    assert got == ["a" * 50, "b" * 50 + "...", None, "短" * 50 + "..."]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (0.125,), (-0.125,), (3.14159,)], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"))).collect()]
    assert got == [1.01, 2.5, 0.12, -0.12, 3.14]


def test_decimal_overflow_fails(spark):
    df = spark.createDataFrame([(1e20,)], "v double")
    with pytest.raises(Exception, match="does not fit"):
        df.select(to_decimal(F.col("v"), 15, 2, "v")).collect()
