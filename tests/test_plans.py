"""Physical plans: filters reach the scan, scans read only needed columns, one shuffle per report."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from triplake.layout import fresh_layout
from triplake.operators import indicators
from triplake.operators.refine import refine_services
from triplake.plans import jobs
from triplake.sources.feeds import read_feed_tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_range_and_quality_filter_are_pushed_to_the_scan(spark, sf_small):
    feeds = read_feed_tables(spark, sf_small)
    text = plan(indicators.month_hourly_profile(refine_services(feeds), 2023, 5))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-05-01T00:00)" in text
    assert "LessThan(tpep_pickup_datetime,2023-06-01T00:00)" in text
    assert "GreaterThan(total_amount,0.0)" in text and "GreaterThan(passenger_count,0.0)" in text
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert len(schemas) == 2
    for schema in schemas:
        assert "trip_distance" not in schema and "fare_amount" not in schema
        assert len(schema.split(",")) == 4


def test_reports_shuffle_once_after_partial_aggregation(spark, sf_small):
    feeds = read_feed_tables(spark, sf_small)
    text = plan(indicators.zone_monthly_amount(refine_services(feeds, extra_columns=["PULocationID"])))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "partial_sum" in text and "partial_count" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_service_filter_prunes_refined_partitions(spark, golden):
    layout = fresh_layout(spark, prefix="t_plan")
    jobs.refine_job(spark, layout, sources=golden)
    refined = jobs.read_refined(spark, layout)
    text = plan(indicators.service_monthly_amount(refined, "yellow", dt.date(2023, 1, 1), dt.date(2023, 5, 1)))
    assert re.search(r"PartitionFilters: \[[^\]]*\(service#\d+ = yellow\)", text)
    assert "GreaterThanOrEqual(pickup_ts,2023-01-01T00:00)" in text


def test_reprocessing_a_month_reads_only_that_raw_folder(spark, golden):
    layout = fresh_layout(spark, prefix="t_plan_raw")
    jobs.land_range(spark, golden, layout, "2023-01", "2023-05")
    batch = jobs.refined_batch(spark, layout, ["yellow"], months=[dt.date(2023, 1, 1)])
    text = plan(batch)
    assert re.search(r"PartitionFilters: \[[^\]]*source_month#\d+ (IN \(|= )2023-01-01", text)


def test_landing_pushes_its_month_list_to_the_feed_scan(spark, sf_small):
    from pyspark.sql import functions as F

    from triplake.sources.raw import prepare_raw

    feeds = read_feed_tables(spark, sf_small)
    months = [dt.date(2023, m, 1) for m in range(1, 4)]
    text = plan(prepare_raw(feeds["yellow"].where(F.col("source_month").isin(months)), "yellow"))
    assert "PushedFilters: [In(source_month, [2023-01-01,2023-02-01,2023-03-01])]" in text
