"""Column helpers: month parsing, calendar parts, whitespace, exact means and sums."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from triplake.functions.aggregates import Mean, Sum, summarize, trips
from triplake.functions.columns import collapse_whitespace, iso_weekday, month_label, month_start
from triplake.functions.dates import month_range, parse_month_bound, parse_month_bound_value

BOUNDS = [
    ("01/01/2023", dt.date(2023, 1, 1)),
    (" 15/06/2023 ", dt.date(2023, 6, 1)),
    ("29/02/2024", dt.date(2024, 2, 1)),
    ("2023-02", dt.date(2023, 2, 1)),
    ("2023-02 ", dt.date(2023, 2, 1)),
    ("31/02/2023", None),
    ("2023-13", None),
    ("2023-00", None),
    ("01/01/0000", None),
    ("0000-01", None),
    ("31/12/9999", dt.date(9999, 12, 1)),
    ("1/1/2023", None),
    ("last month", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_parse_month_bound_column_and_value_agree(spark):
    df = spark.createDataFrame([(t,) for t, _ in BOUNDS], "t string")
    got = [r.m for r in df.select(parse_month_bound(F.col("t")).alias("m")).collect()]
    assert got == [want for _, want in BOUNDS]
    assert [parse_month_bound_value(t) for t, _ in BOUNDS] == [want for _, want in BOUNDS]


def test_month_range_crosses_year_end():
    assert month_range(dt.date(2022, 11, 1), dt.date(2023, 2, 1)) == [
        dt.date(2022, 11, 1), dt.date(2022, 12, 1), dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    ]
    assert month_range(dt.date(2023, 5, 1), dt.date(2023, 5, 1)) == [dt.date(2023, 5, 1)]
    assert month_range(dt.date(2023, 5, 1), dt.date(2023, 4, 1)) == []


def test_calendar_parts_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York: a zoned type would shift it to 03:30.
        df = spark.sql("SELECT TIMESTAMP_NTZ '2023-03-12 02:30:00' AS t")
        row = df.select(
            F.hour("t").alias("h"), month_start(F.col("t")).alias("m"), month_label(F.col("t")).alias("l"),
            iso_weekday(F.col("t")).alias("w"),
        ).first()
        assert (row.h, row.m, row.l, row.w) == (2, dt.date(2023, 3, 1), "2023-03", 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_collapse_whitespace(spark):
    df = spark.createDataFrame([("  a \t b\n\n c  ",), ("x",), (None,)], "s string")
    assert [r.c for r in df.select(collapse_whitespace(F.col("s")).alias("c")).collect()] == ["a b c", "x", None]


def _half_up(values, scale=2):
    ds = [Decimal(repr(v)) for v in values if v is not None]
    if not ds:
        return None
    mean = sum(ds) / len(ds)
    return float(mean.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


def test_mean_rounds_ties_half_up_exactly(spark):
    rows = [("a", 23.81), ("a", 23.82), ("b", 1.0), ("b", 1.51), ("c", -1.0), ("c", -1.01), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.m for r in summarize(df, ["g"], m=Mean("x"), n=trips()).collect()}
    assert got == {"a": 23.82, "b": 1.26, "c": -1.01, "d": None}


def test_mean_and_sum_match_decimal_arithmetic_on_random_cents(spark):
    rng = random.Random(5)
    rows = []
    for g in range(40):
        for _ in range(rng.randint(1, 60)):
            rows.append((g, rng.randint(-5000, 2_000_000) / 100))
    df = spark.createDataFrame(rows, "g int, x double").repartition(7)
    got = {r.g: (r.m, r.s) for r in summarize(df, ["g"], m=Mean("x"), s=Sum("x")).collect()}
    for g in range(40):
        values = [x for k, x in rows if k == g]
        exact_sum = float(sum(Decimal(repr(v)) for v in values))
        assert got[g] == (_half_up(values), exact_sum)


def test_mean_falls_back_for_values_finer_than_cents(spark):
    df = spark.createDataFrame([(0.001,), (0.002,), (1.0,)], "x double")
    row = summarize(df.withColumn("g", F.lit(1)), ["g"], m=Mean("x")).first()
    assert row.m == pytest.approx(0.33)
