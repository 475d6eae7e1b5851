"""Changes between deliveries, absurd amounts, and reprocessing from the raw layer."""

from __future__ import annotations

from collections import Counter

from conftest import feed_frame
from pyspark.sql import functions as F

from triplake.functions.aggregates import Mean, Sum, summarize
from triplake.layout import fresh_layout
from triplake.operators.audits import delivery_changes
from triplake.operators import indicators
from triplake.operators.refine import refine_services
from triplake.plans import jobs
from triplake.plans import queries as q
from triplake.schemas import MONTH_COL, PUBLISHED_TABLES, REFINED_TRIPS, YELLOW_FEED
from triplake.sources.raw import read_raw


def _value(x):
    return None if x != x else x


def _changes_by_hand(first, second):
    """Rows left over after pairing equal ones, counted per trip, in plain Python."""
    names = YELLOW_FEED.fieldNames()
    key = [names.index(n) for n in ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")]
    rows = [Counter(tuple(map(_value, r)) for r in d.select(*names).collect()) for d in (first, second)]
    sides = []
    for left in (rows[0] - rows[1], rows[1] - rows[0]):
        trips = Counter()
        for row, n in left.items():
            trips[tuple(row[k] for k in key)] += n
        sides.append(trips)
    return {(*t, sides[0][t] - min(s), sides[1][t] - min(s), min(s)) for t in sides[0] | sides[1] for s in [(sides[0][t], sides[1][t])]}


def test_delivery_changes_equal_a_comparison_by_hand(spark, sf_small):
    first = spark.read.parquet(f"{sf_small}/yellow_trips.parquet").where("source_month = date '2023-04-01'")
    second = spark.read.parquet(f"{sf_small}/yellow_revised.parquet")
    got = [tuple(r) for r in q.delivery_changes(spark, sf_small).collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == _changes_by_hand(first, second)


def test_delivery_changes_pair_copies_and_missing_values(spark):
    trip = dict(vendor_id=1, pickup="2023-04-02 10:00:00", dropoff="2023-04-02 10:10:00", passengers=1.0, source_month="2023-04-01", zone=3)
    first = feed_frame(spark, "yellow", [trip | {"total": t} for t in (5.0, 5.0, 5.0, float("nan"))] + [{"source_month": "2023-04-01"}])
    second = feed_frame(spark, "yellow", [trip | {"total": t} for t in (5.0, None, 7.0)])
    got = {r.vendor_id: (r.removed, r.added, r.changed) for r in delivery_changes(first, second, "yellow").collect()}
    assert got == {1: (1, 0, 1), None: (1, 0, 0)}
    assert delivery_changes(first, first, "yellow").isEmpty()


def test_absurd_amounts_do_not_overflow(spark):
    df = spark.createDataFrame([(1, 9e16), (1, 9e16), (2, -9e16), (2, -9e16), (3, -0.01), (3, -0.02), (4, 23.81), (4, 23.82)], "k int, x double")
    got = {r.k: (r.mean, r.total) for r in summarize(df, ["k"], mean=Mean("x"), total=Sum("x")).collect()}
    assert got == {1: (9e16, 1.8e17), 2: (-9e16, -1.8e17), 3: (-0.02, -0.03), 4: (23.82, 47.63)}


def test_reprocessing_replaces_a_landed_month(spark, sf_small):
    layout = q._land_and_refine(spark, sf_small, "before")
    months = {r.source_month: r["count"] for r in read_raw(spark, layout.raw_path("yellow"), "yellow").groupBy(MONTH_COL).count().collect()}
    assert len(months) == 8
    layout = q._reprocess(spark, sf_small, "after")
    after = {r.source_month: r["count"] for r in read_raw(spark, layout.raw_path("yellow"), "yellow").groupBy(MONTH_COL).count().collect()}
    redelivered = spark.read.parquet(f"{sf_small}/yellow_redelivered.parquet").count()
    assert after == months | {q.REDELIVERED_MONTH: redelivered}


def test_restored_tables_hold_what_they_held(spark, golden):
    layout = fresh_layout(spark, prefix="restore")
    jobs.refine_job(spark, layout, sources={s: f.withColumn("fee", F.lit(2.5)) for s, f in golden.items()}, extra_columns=["fee"])
    jobs.publish_job(spark, layout)
    names = [layout.table_name(spec) for spec in PUBLISHED_TABLES]
    before = [sorted(map(str, spark.table(n).collect())) for n in names]
    for name in names:
        spark.sql(f"DROP TABLE {name}")
    for _ in range(2):  # the second time nothing is lost
        assert jobs.restore_tables(spark, layout) == names
        assert [sorted(map(str, spark.table(n).select(*spark.table(n).columns).collect())) for n in names] == before
    assert "fee" in spark.table(layout.table_name(REFINED_TRIPS)).columns


def test_reports_over_the_golden_trips(spark, golden):
    refined = refine_services(golden, extra_columns=["PULocationID"])

    def rows(df):
        return {tuple(str(v) if hasattr(v, "year") else v for v in r) for r in df.collect()}

    assert rows(indicators.monthly_amount_by_vendor(refined)) == {
        ("2023-01-01", "yellow", 1, 10.0, 1), ("2023-01-01", "yellow", 2, 20.5, 2), ("2008-12-01", "yellow", 1, 7.0, 1),
        ("2023-04-01", "yellow", 1, 30.0, 1), ("2023-05-01", "yellow", 2, 40.0, 1),
        ("2023-05-01", "green", 2, 1.0, 1), ("2023-05-01", "green", None, 1.51, 1),
    }
    assert rows(indicators.monthly_revenue_by_service(refined)) == {
        ("2023-01-01", "yellow", 3, 51.0), ("2008-12-01", "yellow", 1, 7.0), ("2023-04-01", "yellow", 1, 30.0),
        ("2023-05-01", "yellow", 1, 40.0), ("2023-05-01", "green", 2, 2.51),
    }
    assert rows(indicators.hourly_passengers_by_service(refined)) == {
        ("yellow", 8, 1.67, 3), ("yellow", 23, 2.67, 3), ("green", 0, 1.5, 2),
    }
    assert rows(indicators.weekday_hourly_profile(refined)) == {  # 2023-01-10 was a Tuesday
        (2, 8, 3, 1.67), (3, 23, 2, 2.0), (7, 23, 1, 4.0), (1, 0, 1, 1.0), (2, 0, 1, 2.0),
    }
    assert rows(indicators.daily_trip_counts(refined)) == {
        ("2023-01-10", "yellow", 3, 51.0), ("2008-12-31", "yellow", 1, 7.0), ("2023-04-30", "yellow", 1, 30.0),
        ("2023-05-31", "yellow", 1, 40.0), ("2023-05-01", "green", 1, 1.0), ("2023-05-02", "green", 1, 1.51),
    }
