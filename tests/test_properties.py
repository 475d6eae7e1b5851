"""Properties: parsers agree, refine is the filtered harmonisation, reruns change nothing."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triplake.functions.dates import parse_month_bound, parse_month_bound_value
from triplake.operators.refine import harmonize_services, refine_services, refined_passes
from triplake.sources.feeds import read_feed_tables

_digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
_bound = st.one_of(
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", _digits, _digits, _digits),
    st.builds(lambda y, m: f"{y}-{m}", _digits, _digits),
    st.builds(lambda s, pad: " " * pad + s + " " * pad, st.sampled_from(["01/01/2023", "2023-12"]), st.integers(0, 2)),
    st.text(max_size=12),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(_bound, min_size=40, max_size=40))
def test_spark_and_python_month_parsers_agree(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(parse_month_bound(F.col("t")).alias("m")).collect()]
    assert got == [parse_month_bound_value(t) for t in texts]


def test_refine_is_exactly_the_harmonised_rows_that_pass(spark, data_root):
    for folder in ("sf0.001", "odd"):
        feeds = read_feed_tables(spark, os.path.join(data_root, folder))
        refined = refine_services(feeds)
        passing = harmonize_services(feeds).where(refined_passes())
        assert refined.exceptAll(passing).count() == 0
        assert passing.exceptAll(refined).count() == 0


@settings(max_examples=4, deadline=None)
@given(st.permutations(list(range(6))), st.lists(st.booleans(), min_size=6, max_size=6))
def test_binding_by_name_ignores_column_order_and_case(spark, order, upper):
    import datetime as dt

    from triplake.sources.feeds import enforce_schema

    # A made-up drifted file: the same six fields in any order and letter case.
    fields = [
        ("VendorID", "int", 2), ("tpep_pickup_datetime", "timestamp_ntz", dt.datetime(2023, 1, 2, 3, 4)),
        ("passenger_count", "bigint", 3), ("total_amount", "double", 12.5), ("Airport_fee", "double", 1.25),
        ("source_month", "date", dt.date(2023, 1, 1)),
    ]
    chosen = [fields[i] for i in order]
    names = [n.upper() if up and n != "source_month" else n.lower() for (n, _, _), up in zip(chosen, upper)]
    schema = ", ".join(f"{n} {t}" for n, (_, t, _) in zip(names, chosen))
    df = spark.createDataFrame([tuple(v for _, _, v in chosen)], schema)
    row = enforce_schema(df, "yellow").first()
    assert (row.VendorID, row.passenger_count, row.total_amount, row.Airport_fee) == (2, 3.0, 12.5, 1.25)
    assert row.tpep_pickup_datetime == dt.datetime(2023, 1, 2, 3, 4) and row.source_month == dt.date(2023, 1, 1)
