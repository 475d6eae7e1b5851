"""Raw landing, schema binding, reprocessing and the end-to-end job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import feed_frame, feed_only, golden_feeds
from triplake.layout import fresh_layout
from triplake.operators import indicators
from triplake.operators.refine import refine_services
from triplake.plans import jobs
from triplake.schemas import MONTHLY_AMOUNT, YELLOW_FEED
from triplake.sources.feeds import enforce_schema, read_feed_tables, read_monthly_files
from triplake.sources.raw import raw_content, read_raw


def _raw_counts(spark, layout, services=("yellow", "green")):
    return {(r.service, r.source_month): r.rows for r in
            raw_content(spark, {s: layout.raw_path(s) for s in services}).collect()}


def test_land_range_reports_missing_months_and_reruns_idempotently(spark, golden):
    layout = fresh_layout(spark, prefix="t_land")
    status = jobs.land_range(spark, golden, layout, "01/01/2023", " 2023-05 ", [" Yellow", "GREEN"])
    got = {(r.service, r.source_month): (r.status, r.rows) for r in status.collect()}
    assert len(got) == 10
    assert got[("yellow", dt.date(2023, 1, 1))] == ("landed", 8)
    assert got[("yellow", dt.date(2023, 2, 1))] == ("missing", 0)
    assert got[("green", dt.date(2023, 5, 1))] == ("landed", 5)
    first = _raw_counts(spark, layout)
    jobs.land_range(spark, golden, layout, "2023-01", "2023-05")
    assert _raw_counts(spark, layout) == first
    assert set(first) == {("yellow", dt.date(2023, 1, 1)), ("yellow", dt.date(2023, 4, 1)),
                          ("yellow", dt.date(2023, 5, 1)), ("green", dt.date(2023, 5, 1))}


def test_reversed_range_is_an_error(spark, golden):
    layout = fresh_layout(spark, prefix="t_reversed")
    with pytest.raises(ValueError, match="reversed_range"):
        jobs.land_range(spark, golden, layout, "2023-05", "2023-01")
    with pytest.raises(ValueError, match="unknown"):
        jobs.land_range(spark, golden, layout, "2023-01", "2023-02", ["fhv"])


def test_landed_rows_are_bound_and_nan_free(spark, golden):
    layout = fresh_layout(spark, prefix="t_bound")
    jobs.land_range(spark, golden, layout, "2023-01", "2023-01", ["yellow"])
    raw = read_raw(spark, layout.raw_path("yellow"), "yellow")
    assert raw.where(F.isnan("passenger_count")).count() == 0
    assert raw.where(F.col("service") != "yellow").count() == 0
    assert raw.count() == 8


def test_drifted_file_binds_by_name(spark):
    # A corrected file: shuffled columns, narrower integers, lower-case name, an extra column, a NaN.
    drifted = spark.createDataFrame(
        [(9.5, 7, dt.datetime(2023, 1, 5, 1, 2), 3, 0.25, 1.5, float("nan"), dt.date(2023, 1, 1))],
        "total_amount double, VendorID int, tpep_pickup_datetime timestamp_ntz, passenger_count bigint, "
        "airport_fee double, cbd_congestion_fee double, extra double, source_month date",
    )
    bound = enforce_schema(drifted, "yellow")
    assert bound.columns == YELLOW_FEED.fieldNames() + ["source_month"]
    row = bound.first()
    assert (row.VendorID, row.passenger_count, row.Airport_fee, row.total_amount) == (7, 3.0, 0.25, 9.5)
    assert row.extra is None and row.tpep_dropoff_datetime is None
    assert dict(bound.dtypes)["passenger_count"] == "double"
    bad = drifted.withColumn("passenger_count", F.lit("three"))
    with pytest.raises(TypeError):
        enforce_schema(bad, "yellow")


def test_monthly_files_by_template(spark, scratch):
    rows = [dict(vendor_id=1, pickup="2023-01-02 10:00:00", dropoff="2023-01-02 10:30:00", passengers=1.0,
                 total=5.0, source_month="2023-01-01")]
    feed_only(feed_frame(spark, "yellow", rows), "yellow").write.parquet(f"{scratch}/yellow_tripdata_2023-01.parquet")
    template = scratch + "/{service}_tripdata_{month}.parquet"
    df, missing = read_monthly_files(spark, template, "yellow", [dt.date(2023, 1, 1), dt.date(2023, 2, 1)])
    assert missing == [dt.date(2023, 2, 1)]
    row = df.first()
    assert (row.service, row.source_month, row.total_amount) == ("yellow", dt.date(2023, 1, 1), 5.0)


def test_reland_and_reprocess_touch_only_that_month(spark, golden):
    layout = fresh_layout(spark, prefix="t_reland")
    jobs.land_range(spark, golden, layout, "2023-01", "2023-05")
    jobs.refine_job(spark, layout)
    before = {(r.service, r.source_month): r.n for r in jobs.read_refined(spark, layout)
              .groupBy("service", "source_month").agg(F.count("*").alias("n")).collect()}
    corrected = feed_frame(spark, "yellow", [
        dict(vendor_id=2, pickup="2023-01-20 10:00:00", dropoff="2023-01-20 10:30:00", passengers=2.0,
             total=12.0, source_month="2023-01-01"),
    ])
    for _ in range(2):
        jobs.land_file(corrected, "yellow", layout)
        jobs.refine_job(spark, layout, services=["yellow"], months=[dt.date(2023, 1, 1)])
    after = {(r.service, r.source_month): r.n for r in jobs.read_refined(spark, layout)
             .groupBy("service", "source_month").agg(F.count("*").alias("n")).collect()}
    assert after[("yellow", dt.date(2023, 1, 1))] == 1
    assert {k: v for k, v in after.items() if k != ("yellow", dt.date(2023, 1, 1))} == \
        {k: v for k, v in before.items() if k != ("yellow", dt.date(2023, 1, 1))}
    assert _raw_counts(spark, layout)[("yellow", dt.date(2023, 1, 1))] == 1


def test_refine_keeps_old_rows_of_a_partition_without_valid_rows(spark, golden):
    layout = fresh_layout(spark, prefix="t_keep")
    jobs.refine_job(spark, layout, sources=golden)
    invalid = feed_frame(spark, "green", [
        dict(vendor_id=2, pickup="2023-05-09 10:00:00", dropoff="2023-05-09 10:30:00", passengers=0.0,
             total=12.0, source_month="2023-05-01"),
    ])
    jobs.refine_job(spark, layout, services=["green"], sources={"green": invalid})
    assert jobs.read_refined(spark, layout).where(F.col("service") == "green").count() == 2


def test_end_to_end_equals_the_plain_computation_and_reruns_cleanly(spark, golden):
    layout = fresh_layout(spark, prefix="t_e2e")
    for _ in range(2):
        jobs.run_end_to_end(spark, golden, layout, "01/01/2023", "01/05/2023", ["green", "yellow"])
    published = sorted(map(tuple, spark.table(layout.table_name(MONTHLY_AMOUNT)).collect()))
    expected = sorted(map(tuple, indicators.monthly_amount(refine_services(golden)).collect()))
    assert published == expected


@pytest.mark.parametrize("stop_at", range(5))
def test_any_prefix_of_steps_then_a_full_run_equals_a_clean_run(spark, stop_at):
    feeds = golden_feeds(spark)
    clean = fresh_layout(spark, prefix="t_clean")
    jobs.run_end_to_end(spark, feeds, clean, "2023-01", "2023-05")
    layout = fresh_layout(spark, prefix="t_resume")
    for step in jobs.end_to_end_steps(spark, feeds, layout, "2023-01", "2023-05")[:stop_at]:
        step.run()
    jobs.run_end_to_end(spark, feeds, layout, "2023-01", "2023-05")
    for get in (jobs.read_refined, lambda s, lay: s.table(lay.table_name(MONTHLY_AMOUNT))):
        assert sorted(map(repr, get(spark, layout).collect())) == sorted(map(repr, get(spark, clean).collect()))


def test_a_range_without_any_file_reports_missing_and_publishes_empty_tables(spark, golden):
    layout = fresh_layout(spark, prefix="t_empty")
    status = jobs.run_end_to_end(spark, golden, layout, "2023-02", "2023-03")
    assert {(r.status, r.rows) for r in status.collect()} == {("missing", 0)}
    assert jobs.read_refined(spark, layout).count() == 0
    assert spark.table(layout.table_name(MONTHLY_AMOUNT)).count() == 0


def test_refine_skips_a_service_with_nothing_landed(spark, golden):
    layout = fresh_layout(spark, prefix="t_one_landed")
    jobs.land_range(spark, golden, layout, "2023-01", "2023-01", ["yellow"])
    jobs.refine_job(spark, layout)
    assert {r.service for r in jobs.read_refined(spark, layout).collect()} == {"yellow"}


def test_requests_landing_reports_rejections_and_missing_months(spark, golden):
    from triplake.sources.requests import REQUEST_COLUMNS

    t0 = dt.datetime(2023, 7, 1)
    requests = spark.createDataFrame([
        (1, t0, "2023-01", "2023-02", ["yellow"]),
        (2, t0, "2023-05", "2023-04", ["green"]),
        (3, t0, "2023-01", "2023-01", None),
    ], REQUEST_COLUMNS)
    layout = fresh_layout(spark, prefix="t_requests")
    status = {(r.request_id, r.service, r.source_month.month): (r.status, r.rows)
              for r in jobs.land_requests(spark, requests, golden, layout).collect()}
    assert status == {
        (1, "yellow", 1): ("landed", 8), (1, "yellow", 2): ("missing", 0),
        (3, "yellow", 1): ("landed", 8), (3, "green", 1): ("missing", 0),
    }
    rejected = spark.read.parquet(layout.report_path("rejected_requests")).collect()
    assert [(r.request_id, r.reason) for r in rejected] == [(2, "reversed_range")]
    report = spark.read.parquet(layout.report_path("landing_status"))
    assert report.where("status = 'missing'").count() == 2
    assert _raw_counts(spark, layout) == {("yellow", dt.date(2023, 1, 1)): 8}


def test_command_line_runs_the_layer_jobs(spark, golden, scratch):
    from triplake import cli
    from triplake.layout import LakeLayout

    feeds_dir = f"{scratch}/feeds"
    for service, df in golden.items():
        df.write.parquet(f"{feeds_dir}/{service}_trips.parquet")
    lake = f"{scratch}/lake"
    assert cli.main(["land", "--lake", lake, "--feeds", feeds_dir, "--start", "2023-01", "--end", "2023-05",
                     "--refined-db", "cli_refined", "--trusted-db", "cli_trusted"]) == 0
    assert cli.main(["refine", "--lake", lake, "--refined-db", "cli_refined", "--trusted-db", "cli_trusted"]) == 0
    assert cli.main(["refine", "--lake", lake, "--services", "yellow", "--months", "2023-01",
                     "--refined-db", "cli_refined", "--trusted-db", "cli_trusted"]) == 0
    assert cli.main(["publish", "--lake", lake, "--refined-db", "cli_refined", "--trusted-db", "cli_trusted"]) == 0
    layout = LakeLayout(root=lake, refined_db="cli_refined", trusted_db="cli_trusted")
    published = sorted(map(tuple, spark.table(layout.table_name(MONTHLY_AMOUNT)).collect()))
    assert published == sorted(map(tuple, indicators.monthly_amount(refine_services(golden)).collect()))


def test_landing_monthly_files_by_template(spark, golden, scratch):
    from triplake import cli
    from triplake.layout import LakeLayout

    for service, df in golden.items():
        for month in {r.source_month for r in df.select("source_month").collect()}:
            part = df.where(F.col("source_month") == month)
            feed_only(part, service).write.parquet(f"{scratch}/files/{service}_tripdata_{month:%Y-%m}.parquet")
    template = scratch + "/files/{service}_tripdata_{month}.parquet"
    layout = fresh_layout(spark, prefix="t_template")
    manifest = jobs.request_months(spark, "2022-12", "2023-05")
    status = {(r.service, r.source_month.month): (r.status, r.rows) for r in
              jobs.land_files(spark, template, manifest, layout).collect()}
    assert status[("yellow", 1)] == ("landed", 8) and status[("green", 5)] == ("landed", 5)
    assert status[("green", 1)] == ("missing", 0) and status[("yellow", 12)] == ("missing", 0)
    assert _raw_counts(spark, layout) == {("yellow", dt.date(2023, 1, 1)): 8, ("yellow", dt.date(2023, 4, 1)): 1,
                                          ("yellow", dt.date(2023, 5, 1)): 1, ("green", dt.date(2023, 5, 1)): 5}
    lake = f"{scratch}/lake"
    assert cli.main(["land", "--lake", lake, "--template", template, "--start", "2023-05", "--end", "2023-05"]) == 0
    assert _raw_counts(spark, LakeLayout(root=lake)) == {("yellow", dt.date(2023, 5, 1)): 1,
                                                         ("green", dt.date(2023, 5, 1)): 5}


def test_command_line_lands_requests(spark, golden, scratch):
    from triplake import cli
    from triplake.layout import LakeLayout
    from triplake.sources.requests import REQUEST_COLUMNS

    feeds_dir = f"{scratch}/feeds"
    for service, df in golden.items():
        df.write.parquet(f"{feeds_dir}/{service}_trips.parquet")
    # Landing requests made up for the test: one valid, one reversed.
    t0 = dt.datetime(2023, 7, 1)
    spark.createDataFrame([(1, t0, "2023-05", "2023-05", None), (2, t0, "2023-05", "2023-01", ["green"])],
                          REQUEST_COLUMNS).write.parquet(f"{scratch}/requests")
    lake = f"{scratch}/lake"
    assert cli.main(["land", "--lake", lake, "--feeds", feeds_dir, "--requests", f"{scratch}/requests"]) == 0
    layout = LakeLayout(root=lake)
    assert _raw_counts(spark, layout) == {("yellow", dt.date(2023, 5, 1)): 1, ("green", dt.date(2023, 5, 1)): 5}
    rejected = spark.read.parquet(layout.report_path("rejected_requests")).collect()
    assert [(r.request_id, r.reason) for r in rejected] == [(2, "reversed_range")]
    with pytest.raises(SystemExit):
        cli.main(["land", "--lake", lake, "--feeds", feeds_dir])


@pytest.mark.parametrize("delay", [0.2, 0.6, 1.2])
def test_a_refine_write_cancelled_midway_is_finished_by_a_rerun(spark, sf_small, delay):
    import threading

    feeds = read_feed_tables(spark, sf_small)
    clean = fresh_layout(spark, prefix="t_cancel_clean")
    jobs.refine_job(spark, clean, sources=feeds)
    layout = fresh_layout(spark, prefix="t_cancel")
    jobs.refine_job(spark, layout, sources=golden_feeds(spark))
    sc = spark.sparkContext
    group = f"cancel-{delay}"
    sc.setJobGroup(group, "refine stopped part-way", interruptOnCancel=True)
    timer = threading.Timer(delay, lambda: sc.cancelJobGroup(group))
    timer.start()
    try:
        jobs.refine_job(spark, layout, sources=feeds)
    except Exception:
        pass
    finally:
        timer.cancel()
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs.refine_job(spark, layout, sources=feeds)
    got = jobs.read_refined(spark, layout)
    # Golden partitions the full run does not touch keep their rows; all others equal a clean run.
    touched = {(r.service, r.source_month) for r in jobs.read_refined(spark, clean)
               .select("service", "source_month").distinct().collect()}
    mine = got.where(F.struct("service", "source_month").isin([F.struct(F.lit(s), F.lit(m)) for s, m in touched]))
    assert mine.exceptAll(jobs.read_refined(spark, clean)).count() == 0
    assert jobs.read_refined(spark, clean).exceptAll(mine).count() == 0
