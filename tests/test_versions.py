"""Writes that fail or stop midway, earlier versions, and refreshes that read only what changed."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import feed_frame, feed_only
from pyspark.sql import functions as F

from triplake.layout import fresh_layout
from triplake.operators import indicators
from triplake.operators.refine import refine_services
from triplake.plans import history, jobs, refresh
from triplake.schemas import HOURLY_PASSENGERS, MONTHLY_AMOUNT, REFINED_TRIPS, TRIP_SUMS
from triplake.sinks.tables import current_comments, publish, read_version, register_table, restore_version
from triplake.sinks.versions import VersionedFolder
from triplake.sources.deliveries import delivery_status, land_deliveries, record_arrivals
from triplake.sources.raw import raw_content, read_raw

JANUARY, MAY = dt.date(2023, 1, 1), dt.date(2023, 5, 1)


def rows(df):
    return sorted(map(repr, df.collect()))


def broken(df):
    """The same rows; the last ones raise an error when they are written."""
    name = df.columns[0]
    late = F.monotonically_increasing_id() >= df.count() - 1
    return df.coalesce(1).withColumn(name, F.when(late, F.raise_error(F.lit("broken"))).otherwise(F.col(name)).cast(df.schema[0].dataType))


def landed_lake(spark, feeds, name):
    layout = fresh_layout(spark, prefix=name)
    for service, feed in feeds.items():
        jobs.land_file(feed, service, layout)
    return layout


def corrected(spark, month="2023-01-01", total=12.0):
    """One made-up trip, delivered as a whole month."""
    return feed_frame(spark, "yellow", [
        dict(vendor_id=2, pickup="2023-01-20 10:00:00", dropoff="2023-01-20 10:30:00", passengers=2.0, total=total, source_month=month)])


def test_a_write_that_fails_leaves_the_old_rows(spark, golden):
    layout = landed_lake(spark, golden, "t_fail")
    jobs.refine_job(spark, layout)
    jobs.publish_job(spark, layout)
    raw = layout.raw_path("yellow")
    held = {spec: (spark.table(layout.table_name(spec)), rows(spark.table(layout.table_name(spec)))) for spec in (REFINED_TRIPS, MONTHLY_AMOUNT)}
    landed = rows(read_raw(spark, raw, "yellow"))
    with pytest.raises(Exception, match="broken"):
        VersionedFolder(spark, raw).replace(broken(read_raw(spark, raw, "yellow")), ["source_month"])
    assert rows(read_raw(spark, raw, "yellow")) == landed
    for spec, (table, before) in held.items():
        comments = current_comments(spark, layout.table_name(spec))
        with pytest.raises(Exception, match="broken"):
            publish(spark, broken(table.union(table)), layout, spec)
        assert rows(spark.table(layout.table_name(spec))) == before
        assert current_comments(spark, layout.table_name(spec)) == comments


def test_a_stop_between_record_and_table_is_caught_up(spark, golden):
    layout = landed_lake(spark, golden, "t_catch_up")
    table = jobs.refine_job(spark, layout)
    data = VersionedFolder(spark, layout.table_path(REFINED_TRIPS))
    one = spark.table(table).where("service = 'green'").limit(1)
    data.replace(one.select(*spark.table(table).columns), REFINED_TRIPS.partition_by)
    assert spark.table(table).where("service = 'green'").count() == 2  # the table was not pointed to it yet
    register_table(spark, layout, REFINED_TRIPS)
    assert spark.table(table).where("service = 'green'").count() == 1


def test_a_commit_without_a_record_does_not_count(spark, scratch):
    data = VersionedFolder(spark, scratch)
    data.replace(spark.range(3).toDF("id"))
    spark.createDataFrame([], "id long").write.parquet(f"{scratch}/versions/version=2/_temporary")  # as a stopped commit leaves it
    assert VersionedFolder(spark, scratch).latest() == 1
    again = VersionedFolder(spark, scratch)
    again.replace(spark.range(5).toDF("id"))
    assert VersionedFolder(spark, scratch).read(spark.range(1).schema).count() == 5
    assert again.read(spark.range(1).schema, version=1).count() == 3
    with pytest.raises(ValueError, match="no version 9"):
        again.parts(9)


def test_earlier_versions_stay_readable_and_can_be_restored(spark, golden):
    layout = landed_lake(spark, golden, "t_rollback")
    table = jobs.refine_job(spark, layout)
    first = rows(spark.table(table))
    comments = current_comments(spark, table)
    jobs.refine_job(spark, layout, ["yellow"], sources={"yellow": corrected(spark)})
    assert rows(read_version(spark, layout, REFINED_TRIPS, 1)) == first != rows(spark.table(table))
    assert restore_version(spark, layout, REFINED_TRIPS, 1) == 3
    assert rows(spark.table(table)) == rows(read_version(spark, layout, REFINED_TRIPS)) == first
    assert read_version(spark, layout, REFINED_TRIPS, 2).count() == len(first) - 3
    assert current_comments(spark, table) == comments


def test_a_refresh_equals_a_full_run_and_reads_only_changed_months(spark, golden):
    layout = landed_lake(spark, golden, "t_refresh")
    refresh.refresh(spark, layout)
    jobs.land_file(corrected(spark), "yellow", layout)
    assert refresh.refine_changed(spark, layout) == ["service=yellow/source_month=2023-01-01"]
    assert refresh.refresh_sums(spark, layout) == ["service=yellow/source_month=2023-01-01"]
    refresh.refresh(spark, layout)
    feeds = golden | {"yellow": golden["yellow"].where(F.col("source_month") != JANUARY).union(corrected(spark))}
    for spec, build in ((MONTHLY_AMOUNT, indicators.monthly_amount), (HOURLY_PASSENGERS, indicators.hourly_passengers)):
        assert rows(spark.table(layout.table_name(spec))) == rows(build(refine_services(feeds)))
    versions = [VersionedFolder(spark, layout.table_path(s)).latest() for s in (REFINED_TRIPS, TRIP_SUMS, MONTHLY_AMOUNT)]
    refresh.refresh(spark, layout)
    assert [VersionedFolder(spark, layout.table_path(s)).latest() for s in (REFINED_TRIPS, TRIP_SUMS, MONTHLY_AMOUNT)] == versions


def test_a_month_without_valid_trips_loses_its_old_ones(spark, golden):
    layout = landed_lake(spark, golden, "t_emptied")
    refresh.refresh(spark, layout)
    jobs.land_file(corrected(spark, total=-1.0), "yellow", layout)
    refresh.refresh(spark, layout)
    assert spark.table(layout.table_name(REFINED_TRIPS)).where(F.col("source_month") == JANUARY).count() == 0
    assert spark.table(layout.table_name(MONTHLY_AMOUNT)).where("trip_month < '2023-04-01'").count() == 0


def test_a_withdrawn_month_comes_back_only_by_landing_it(spark, golden):
    layout = landed_lake(spark, golden, "t_withdraw")
    refresh.refresh(spark, layout)
    assert refresh.withdraw_month(spark, layout, "green", MAY)
    assert not refresh.withdraw_month(spark, layout, "green", MAY)
    refresh.refresh(spark, layout)
    table = layout.table_name(MONTHLY_AMOUNT)
    assert {r.service for r in spark.table(table).collect()} == {"yellow"}
    jobs.land_file(golden["green"], "green", layout)
    refresh.refresh(spark, layout)
    assert rows(spark.table(table)) == rows(indicators.monthly_amount(refine_services(golden)))


def test_history_numbers_every_landing(spark, golden):
    layout = fresh_layout(spark, prefix="t_history")
    at = dt.datetime(2023, 7, 1)
    # Landing requests made up for the test; the second is reversed.
    requests = spark.createDataFrame(
        [(7, at, "2023-01", "2023-02", ["yellow"]), (8, at, "2023-05", "2023-01", None), (5, at, "2023-01", "2023-01", ["yellow"])],
        "request_id long, submitted_at timestamp, date_start string, date_end string, services array<string>")
    history.land_requests_with_history(spark, requests, golden, layout)
    history.land_file_with_history(spark, corrected(spark), "yellow", layout, JANUARY)
    table = history.land_file_with_history(spark, corrected(spark).where("false"), "yellow", layout, JANUARY)
    entries = spark.table(table).orderBy("source_month", "landing_no").collect()
    assert [(r.source_month.month, r.landing_no, r.request_id, r.status, r.rows) for r in entries] == [
        (1, 1, 5, "landed", 8), (1, 2, 7, "landed", 8), (1, 3, None, "landed", 1), (1, 4, None, "missing", 0), (2, 1, 7, "missing", 0)]
    assert [r.landed_at for r in entries[:4]] == sorted(r.landed_at for r in entries[:4])
    assert read_raw(spark, layout.raw_path("yellow"), "yellow").count() == 1


def test_deliveries_land_once_when_complete_and_never_backwards(spark, golden, scratch):
    layout = fresh_layout(spark, prefix="t_parts")

    def arrive(batch, *files):
        named = []
        for name, part in files:
            path = f"{scratch}/{batch}/{name}"
            part.coalesce(1).write.parquet(path)
            named.append((f"{path}/part-0.parquet",))
        listing = spark.createDataFrame(named, "path string").select(F.regexp_replace("path", "/part-0.parquet$", "").alias("path"))
        record_arrivals(listing, layout, batch)
        return land_deliveries(spark, layout)

    first = feed_only(golden["yellow"].where(F.col("source_month") == JANUARY), "yellow")
    second = feed_only(corrected(spark), "yellow")
    old, new = "yellow_tripdata_2023-01_delivery1", "yellow_tripdata_2023-01_delivery2"
    assert arrive(1, (f"{old}_part1of2", first), ("notes.parquet", second)) == []
    assert arrive(2, (f"again/{old}_part1of2", first)) == []  # the same part twice is one part
    assert arrive(3, (f"{new}_part2of2", second), (f"{new}_part1of2", second)) == [("yellow", JANUARY, 2)]
    version = VersionedFolder(spark, layout.raw_path("yellow")).latest()
    assert arrive(4, (f"{old}_part2of2", first)) == []  # complete by now, but older
    assert land_deliveries(spark, layout) == []
    assert VersionedFolder(spark, layout.raw_path("yellow")).latest() == version == 1
    assert [r.rows for r in raw_content(spark, {"yellow": layout.raw_path("yellow")}).collect()] == [2]
    assert {(r.delivery_no, r.status) for r in delivery_status(spark, layout).collect()} == {(1, "superseded"), (2, "current")}
