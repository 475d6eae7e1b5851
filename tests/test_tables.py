"""Table writes: partition overwrite, full overwrite, new columns and comments."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from triplake.layout import fresh_layout
from triplake.plans import jobs
from triplake.schemas import MONTHLY_AMOUNT, REFINED_TRIPS, table_schema
from triplake.sinks.tables import current_comments, publish


def _trip(spark, rows):
    """Refined-shaped rows, made up for the tests, from (vendor, total, service, month) tuples."""
    out = []
    for vendor, total, service, month in rows:
        t = dt.datetime(2023, month, 3, 10, 0)
        out.append((vendor, 1.0, total, t, t, 10, 0, 10, 0, service, dt.date(2023, month, 1)))
    return spark.createDataFrame(out, table_schema(REFINED_TRIPS))


def _content(spark, table):
    return sorted((r.vendor_id, r.total_amount, r.service, r.source_month.month) for r in spark.table(table).collect())


def test_only_partitions_in_the_batch_are_replaced(spark):
    layout = fresh_layout(spark, prefix="t_partitions")
    table = publish(spark, _trip(spark, [(1, 1.0, "green", 1), (1, 2.0, "green", 2)]), layout, REFINED_TRIPS)
    publish(spark, _trip(spark, [(2, 3.0, "yellow", 1), (2, 4.0, "yellow", 2)]), layout, REFINED_TRIPS)
    publish(spark, _trip(spark, [(3, 5.0, "yellow", 1)]), layout, REFINED_TRIPS)
    assert _content(spark, table) == [(1, 1.0, "green", 1), (1, 2.0, "green", 2), (2, 4.0, "yellow", 2),
                                      (3, 5.0, "yellow", 1)]
    # An empty batch changes nothing; the same batch again gives the same table.
    publish(spark, _trip(spark, []), layout, REFINED_TRIPS)
    publish(spark, _trip(spark, [(3, 5.0, "yellow", 1)]), layout, REFINED_TRIPS)
    assert len(_content(spark, table)) == 4


def test_unpartitioned_table_is_replaced_whole(spark):
    layout = fresh_layout(spark, prefix="t_full")
    schema = "trip_month date, service string, avg_amount double"
    five = spark.createDataFrame([(dt.date(2023, m, 1), "yellow", float(m)) for m in range(1, 6)], schema)
    table = publish(spark, five, layout, MONTHLY_AMOUNT)
    two = spark.createDataFrame([(dt.date(2023, m, 1), "green", float(m)) for m in range(1, 3)], schema)
    publish(spark, two, layout, MONTHLY_AMOUNT)
    assert sorted(r.service for r in spark.table(table).collect()) == ["green", "green"]


def test_new_batch_column_is_added_and_bound_by_name(spark):
    layout = fresh_layout(spark, prefix="t_evolve")
    table = publish(spark, _trip(spark, [(1, 1.0, "green", 1)]), layout, REFINED_TRIPS)
    batch = _trip(spark, [(2, 2.0, "yellow", 1)]).withColumn("cbd_congestion_fee", F.lit(0.75))
    reordered = batch.select(*reversed(batch.columns))
    publish(spark, reordered, layout, REFINED_TRIPS)
    df = spark.table(table)
    assert df.columns[-3:] == ["cbd_congestion_fee", "service", "source_month"]
    got = sorted((r.vendor_id, r.total_amount, r.cbd_congestion_fee, r.service) for r in df.collect())
    assert got == [(1, 1.0, None, "green"), (2, 2.0, 0.75, "yellow")]


def test_type_conflict_raises(spark):
    layout = fresh_layout(spark, prefix="t_conflict")
    publish(spark, _trip(spark, [(1, 1.0, "green", 1)]), layout, REFINED_TRIPS)
    bad = _trip(spark, [(2, 2.0, "green", 2)]).withColumn("total_amount", F.lit("2.0"))
    with pytest.raises(TypeError):
        publish(spark, bad, layout, REFINED_TRIPS)


def test_comments_survive_overwrites_and_follow_revisions(spark):
    layout = fresh_layout(spark, prefix="t_comments")
    # Made-up documentation text with a quote, an accent, a backslash and a line break.
    comments = {
        None: "Trips of the lake's\nlayers \\ all",
        "vendor_id": "Código do fornecedor",
        "service": "Service 'key'",
        "source_month": "File month",
    }
    table = publish(spark, _trip(spark, [(1, 1.0, "green", 1)]), layout, REFINED_TRIPS, comments)
    publish(spark, _trip(spark, [(2, 2.0, "green", 1)]), layout, REFINED_TRIPS, comments)
    have = current_comments(spark, table)
    assert have[None] == comments[None]
    assert have["vendor_id"] == "Código do fornecedor"
    assert have["service"] == "Service 'key'"
    assert have["source_month"] == "File month"
    changed = dict(comments, service="Service of the file", vendor_id="Provider")
    publish(spark, _trip(spark, [(3, 3.0, "yellow", 2)]), layout, REFINED_TRIPS, changed)
    have = current_comments(spark, table)
    assert (have["service"], have["vendor_id"]) == ("Service of the file", "Provider")
    assert _content(spark, table) == [(2, 2.0, "green", 1), (3, 3.0, "yellow", 2)]


def test_lost_definition_is_rebuilt_over_all_partitions_and_columns(spark, golden):
    layout = fresh_layout(spark, prefix="restore")
    jobs.land(spark, golden, jobs.request_months(spark, "2023-01", "2023-05", None), layout)
    table = jobs.refine_job(spark, layout)
    more = spark.table(table).where("source_month = date'2023-04-01'").withColumn("added_fee", F.lit(1.5))
    publish(spark, saved_rows(spark, more), layout, REFINED_TRIPS)
    before = sorted(map(repr, spark.table(table).collect()))
    spark.sql(f"DROP TABLE {table}")
    jobs.refine_job(spark, layout, months=[dt.date(2023, 5, 1)])
    assert sorted(map(repr, jobs.read_refined(spark, layout).collect())) == before


def saved_rows(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


def test_comments_stay_when_a_write_brings_none(spark, golden):
    layout = fresh_layout(spark, prefix="comments")
    jobs.land(spark, golden, jobs.request_months(spark, "2023-01", "2023-05", None), layout)
    table = jobs.refine_job(spark, layout)
    own = {None: "own text", "service": "own key", "vendor_id": "own column"}
    publish(spark, saved_rows(spark, spark.table(table)), layout, REFINED_TRIPS, own)
    have = current_comments(spark, table)
    assert have["service"] == "own key"
    jobs.refine_job(spark, layout)
    assert current_comments(spark, table) == have
