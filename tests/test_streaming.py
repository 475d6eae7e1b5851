"""Streaming jobs over monthly files dropped into an inbox, compared with the batch jobs."""

from __future__ import annotations

import os
import time

import pytest
from conftest import feed_frame, golden_feeds
from pyspark.sql import functions as F

from triplake.layout import fresh_layout
from triplake.operators import audits, indicators
from triplake.operators.refine import refine_services
from triplake.sinks.unsorted import OPEN_FILES
from triplake.sinks.versions import VersionedFolder
from triplake.sources.raw import prepare_raw, raw_content, read_raw, write_raw
from triplake.streaming import jobs as streams

SERVICES = ("yellow", "green")


def deliver(feeds, root, service, month):
    """Write one service-month of a feed as one file in the inbox."""
    (
        feeds[service].where(F.col("source_month") == F.lit(month)).coalesce(1)
        .write.mode("overwrite").parquet(f"{root}/inbox/{service}/{month}")
    )


def months(feeds, service):
    return sorted(str(r[0]) for r in feeds[service].select("source_month").distinct().collect())


def sources(spark, root):
    for s in SERVICES:
        os.makedirs(f"{root}/inbox/{s}", exist_ok=True)
    return {s: streams.read_feed_stream(spark, f"{root}/inbox/{s}", s, max_files_per_trigger=1) for s in SERVICES}


def rows(df):
    return sorted(map(repr, df.collect()))


def test_landing_stream_lands_each_file_once(spark):
    feeds = golden_feeds(spark)
    layout = fresh_layout(spark, prefix="t_stream_land")
    for service in SERVICES:
        for month in reversed(months(feeds, service)):
            deliver(feeds, layout.root, service, month)
    for _ in range(2):
        for service in SERVICES:
            streams.start_raw_landing(
                spark, f"{layout.root}/inbox/{service}", service, layout.raw_path(service),
                layout.checkpoint_path(f"land_{service}"),
            ).awaitTermination()
    got = {(r.service, str(r.source_month)): r.rows for r in
           raw_content(spark, {s: layout.raw_path(s) for s in SERVICES}).collect()}
    assert got == {("yellow", "2023-01-01"): 8, ("yellow", "2023-04-01"): 1, ("yellow", "2023-05-01"): 1,
                   ("green", "2023-05-01"): 5}


def test_refine_stream_with_a_restart_equals_the_batch_refine(spark):
    feeds = golden_feeds(spark)
    layout = fresh_layout(spark, prefix="t_stream_refine")
    output, checkpoint = f"{layout.root}/refined", layout.checkpoint_path("refine")
    deliver(feeds, layout.root, "yellow", "2023-01-01")
    first = streams.start_refine(streams.refined_stream(sources(spark, layout.root)), output, checkpoint,
                                 available_now=False, processing_time="0 seconds")
    deadline = time.time() + 60
    while time.time() < deadline and first.lastProgress is None:
        time.sleep(0.05)
    first.stop()
    for service, month in [("green", "2023-05-01"), ("yellow", "2023-05-01"), ("yellow", "2023-04-01")]:
        deliver(feeds, layout.root, service, month)
    streams.start_refine(streams.refined_stream(sources(spark, layout.root)), output, checkpoint).awaitTermination()
    streams.start_refine(streams.refined_stream(sources(spark, layout.root)), output, checkpoint).awaitTermination()
    got = streams.read_refined_output(spark, output)
    assert rows(got) == rows(refine_services(feeds))


def test_indicator_streams_equal_the_batch_indicators(spark):
    feeds = golden_feeds(spark)
    layout = fresh_layout(spark, prefix="t_stream_agg")
    for service in SERVICES:
        for month in months(feeds, service):
            deliver(feeds, layout.root, service, month)
    cases = [
        ("amount", streams.monthly_amount_stream, indicators.monthly_amount(refine_services(feeds))),
        ("hourly", streams.hourly_passengers_stream, indicators.hourly_passengers(refine_services(feeds))),
        ("quality", streams.quality_summary_stream, audits.quality_summary(feeds)),
    ]
    for name, build, expected in cases:
        path = f"{layout.root}/{name}"
        streams.start_result_table(
            build(sources(spark, layout.root)), streams.overwrite_parquet(path), layout.checkpoint_path(name)
        ).awaitTermination()
        assert rows(spark.read.parquet(path)) == rows(expected)


def test_landing_stream_binds_drifted_files_and_keeps_the_later_file_of_a_month(spark):
    import datetime as dt

    layout = fresh_layout(spark, prefix="t_stream_drift")
    inbox = f"{layout.root}/inbox/yellow"
    # Made-up corrected delivery: reordered columns, narrower integers, lower-case fee name, a NaN.
    first = spark.createDataFrame(
        [(dt.datetime(2023, 1, 3, 9), dt.datetime(2023, 1, 3, 9, 30), 5, 2, 11.5, 0.5, dt.date(2023, 1, 1))],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, VendorID int, "
        "passenger_count bigint, total_amount double, airport_fee double, source_month date",
    )
    second = spark.createDataFrame(
        [(7, dt.datetime(2023, 1, 4, 9), dt.datetime(2023, 1, 4, 9, 30), 1.0, float("nan"), dt.date(2023, 1, 1)),
         (7, dt.datetime(2023, 1, 5, 9), dt.datetime(2023, 1, 5, 9, 30), 3.0, 20.0, dt.date(2023, 1, 1))],
        "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, total_amount double, source_month date",
    )
    first.coalesce(1).write.parquet(f"{inbox}/a")
    time.sleep(1.1)
    second.coalesce(1).write.parquet(f"{inbox}/b")
    streams.start_raw_landing(
        spark, inbox, "yellow", layout.raw_path("yellow"), layout.checkpoint_path("land"), max_files_per_trigger=5
    ).awaitTermination()

    got = sorted((r.VendorID, r.passenger_count, r.total_amount) for r in
                 read_raw(spark, layout.raw_path("yellow"), "yellow").collect())
    assert got == [(7, 1.0, None), (7, 3.0, 20.0)]
    only_first = fresh_layout(spark, prefix="t_stream_drift_one")
    streams.land_arrived_files(spark, [f"{inbox}/a"], "yellow", only_first.raw_path("yellow"))
    row = read_raw(spark, only_first.raw_path("yellow"), "yellow").first()
    assert (row.VendorID, row.passenger_count, row.Airport_fee, row.service) == (5, 2.0, 0.5, "yellow")


def test_bare_monthly_files_take_their_month_from_the_name(spark):
    from conftest import feed_frame, feed_only


    layout = fresh_layout(spark, prefix="t_stream_bare")
    inbox = f"{layout.root}/inbox/yellow"
    rows = [dict(vendor_id=1, pickup="2023-03-02 10:00:00", dropoff="2023-03-02 10:30:00", passengers=1.0,
                 total=5.0, source_month="2023-03-01")]
    feed_only(feed_frame(spark, "yellow", rows), "yellow").coalesce(1).write.parquet(
        f"{inbox}/yellow_tripdata_2023-03.parquet"
    )
    streams.start_raw_landing(
        spark, inbox, "yellow", layout.raw_path("yellow"), layout.checkpoint_path("land")
    ).awaitTermination()
    raw = read_raw(spark, layout.raw_path("yellow"), "yellow")
    got = [(str(r.source_month), r.total_amount) for r in raw.collect()]
    assert got == [("2023-03-01", 5.0)]
    assert streams.month_of_path("/x/green_tripdata_2022-12.parquet/part-0.parquet").isoformat() == "2022-12-01"
    assert streams.month_of_path("/x/no_month.parquet") is None
    assert streams.month_of_path("/x/inbox/part-00000-1234-1201-aaaa-c000.snappy.parquet") is None


def test_indicator_stream_keeps_its_state_across_a_restart(spark):
    feeds = golden_feeds(spark)
    layout = fresh_layout(spark, prefix="t_stream_state")
    path, checkpoint = f"{layout.root}/amount", layout.checkpoint_path("amount")
    deliver(feeds, layout.root, "yellow", "2023-01-01")
    deliver(feeds, layout.root, "green", "2023-05-01")
    streams.start_result_table(
        streams.monthly_amount_stream(sources(spark, layout.root)), streams.overwrite_parquet(path), checkpoint
    ).awaitTermination()
    partial = rows(spark.read.parquet(path))
    for month in ("2023-04-01", "2023-05-01"):
        deliver(feeds, layout.root, "yellow", month)
    streams.start_result_table(
        streams.monthly_amount_stream(sources(spark, layout.root)), streams.overwrite_parquet(path), checkpoint
    ).awaitTermination()
    final = rows(spark.read.parquet(path))
    assert final != partial
    assert final == rows(indicators.monthly_amount(refine_services(feeds)))


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_a_month_in_several_parts_lands_whole(spark, scratch, files_per_batch):
    inbox, raw, state = (os.path.join(scratch, name) for name in ("inbox", "raw", "state"))
    rows = [dict(vendor_id=k, pickup="2023-01-10 08:05:00", total=1.0, source_month="2023-01-01") for k in range(40)]
    for delivered in (rows, rows[:30]):  # the second delivery replaces the first
        feed_frame(spark, "yellow", delivered).repartition(4).write.mode("append").parquet(inbox)
        streams.start_raw_landing(spark, inbox, "yellow", raw, state, max_files_per_trigger=files_per_batch).awaitTermination()
        assert read_raw(spark, raw, "yellow").count() == len(delivered)


def test_landing_does_not_sort_what_it_writes(spark, monkeypatch):
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", VersionedFolder.write, []
    monkeypatch.setattr(VersionedFolder, "write", lambda self, *args: seen.append(int(spark.conf.get(setting))) or write(self, *args))
    before, layout = spark.conf.get(setting), fresh_layout(spark, prefix="t_unsorted")
    write_raw(prepare_raw(golden_feeds(spark)["yellow"], "yellow"), layout.raw_path("yellow"))
    assert seen == [OPEN_FILES] and spark.conf.get(setting) == before
    assert read_raw(spark, layout.raw_path("yellow"), "yellow").count() == 10
