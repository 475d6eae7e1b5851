"""Each query on the smallest data folder against its reference SQL, run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from triplake.plans import queries as q
from triplake.plans import reference_sql as sql

CASES = {
    "monthly_amount": (q.monthly_amount, sql.MONTHLY_AMOUNT_SQL),
    "hourly_passengers": (q.hourly_passengers, sql.HOURLY_PASSENGERS_SQL),
    "zone_hourly_profile": (q.zone_hourly_profile, sql.ZONE_HOURLY_PROFILE_SQL),
    "vendor_quality_summary": (q.vendor_quality_summary, sql.VENDOR_QUALITY_SUMMARY_SQL),
    "monthly_amount_by_vendor": (q.monthly_amount_by_vendor, sql.MONTHLY_AMOUNT_BY_VENDOR_SQL),
    "hourly_passengers_by_service": (q.hourly_passengers_by_service, sql.HOURLY_PASSENGERS_BY_SERVICE_SQL),
    "monthly_revenue_by_service": (q.monthly_revenue_by_service, sql.MONTHLY_REVENUE_BY_SERVICE_SQL),
    "hourly_profile_by_month": (q.hourly_profile_by_month, sql.HOURLY_PROFILE_BY_MONTH_SQL),
    "weekday_hourly_profile": (q.weekday_hourly_profile, sql.WEEKDAY_HOURLY_PROFILE_SQL),
    "daily_trip_counts": (q.daily_trip_counts, sql.DAILY_TRIP_COUNTS_SQL),
    "zone_monthly_amount": (q.zone_monthly_amount, sql.ZONE_MONTHLY_AMOUNT_SQL),
    "service_monthly_amount": (q.service_monthly_amount, sql.SERVICE_MONTHLY_AMOUNT_SQL),
    "month_hourly_profile": (q.month_hourly_profile, sql.MONTH_HOURLY_PROFILE_SQL),
    "harmonize_services": (q.harmonize_services_report, sql.HARMONIZED_TRIPS_SQL),
    "quality_summary": (q.quality_summary, sql.QUALITY_SUMMARY_SQL),
    "month_source_mismatch": (q.month_source_mismatch, sql.MONTH_SOURCE_MISMATCH_SQL),
    "duplicate_trips": (q.duplicate_trips, sql.DUPLICATE_TRIPS_SQL),
    "duration_anomalies": (q.duration_anomalies, sql.DURATION_ANOMALIES_SQL),
    "enforce_schema": (q.enforce_schema_report, sql.ENFORCED_REDELIVERY_SQL),
    "source_manifest": (q.source_manifest, sql.SOURCE_MANIFEST_SQL),
    "rejected_requests": (q.rejected_requests, sql.REJECTED_REQUESTS_SQL),
    "request_landing_status": (q.request_landing_status, sql.REQUEST_LANDING_STATUS_SQL),
    "table_comments": (q.table_comments, sql.TABLE_COMMENTS_SQL),
    "rejected_trips": (q.rejected_trips, sql.REJECTED_TRIPS_SQL),
    "refine_trips": (q.refine_trips, sql.REFINED_TRIPS_SQL),
    "land_raw": (q.land_raw, sql.LANDED_RANGE_SQL),
    "publish_monthly_amount": (q.publish_monthly_amount, sql.MONTHLY_AMOUNT_SQL),
    "publish_hourly_passengers": (q.publish_hourly_passengers, sql.HOURLY_PASSENGERS_SQL),
    "partition_inventory": (q.partition_inventory, sql.PARTITION_INVENTORY_SQL),
    "reland_month": (q.reland_month, sql.RELANDED_MONTHS_SQL),
    "reprocess_redelivered_month": (q.reprocess_redelivered_month, sql.REPROCESSED_TRIPS_SQL),
    "redelivery_refresh": (q.redelivery_refresh, sql.REFRESHED_MONTHLY_AMOUNT_SQL),
    "schema_evolution": (q.schema_evolution, sql.EVOLVED_TRIPS_SQL),
    "refine_one_service": (q.refine_one_service, sql.REFINED_TRIPS_SQL),
    "land_requested_months": (q.land_requested_months, sql.LANDED_REQUESTS_SQL),
    "run_end_to_end": (q.run_end_to_end, sql.END_TO_END_MONTHLY_AMOUNT_SQL),
    "trips_in_progress": (q.trips_in_progress, sql.TRIPS_IN_PROGRESS_SQL),
    "incremental_indicators": (q.incremental_indicators, sql.TRIP_SUMS_SQL),
    "rollback_refined": (q.rollback_refined, sql.REFINED_VERSIONS_SQL),
    "withdraw_month": (q.withdraw_month, sql.WITHDRAWN_MONTHLY_AMOUNT_SQL),
}

TABLES = ("yellow_trips", "green_trips", "yellow_redelivered", "yellow_revised", "run_requests", "layer_docs")


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_small, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, sf_small, duck, name):
    fn, statement = CASES[name]
    got = sorted((tuple(_norm(x) for x in r) for r in fn(spark, sf_small).collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in duck.execute(statement).fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_hold_their_rank_bound(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    got = q.monthly_amount_quantiles(spark, data)
    refined = q._refined(spark, data).select(
        F.trunc(F.col("pickup_ts").cast("date"), "month").alias("trip_month"), "service", "total_amount"
    )
    values: dict = {}
    for r in refined.collect():
        values.setdefault((r.trip_month, r.service), []).append(r.total_amount)
    for r in got.collect():
        xs = sorted(values[(r.trip_month, r.service)])
        n = len(xs)
        assert r.trip_count == n
        assert r.p50 <= r.p90 <= r.p99
        for qv, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            # Positions are whole numbers, so even the exact percentile can sit up to one
            # position away from q*n; the sketch adds at most 1% of n to that.
            assert positions and min(abs(p - qv * n) for p in positions) <= 0.01 * n + 1
    assert got.count() == len(values)


def test_ordered_results(spark, sf_small):
    months = [r.trip_month for r in q.publish_monthly_amount(spark, sf_small).collect()]
    assert months == sorted(months)
    hours = [r.pickup_hour for r in q.month_hourly_profile(spark, sf_small).collect()]
    assert hours == sorted(hours)
    labels = [r.month_label for r in q.service_monthly_amount(spark, sf_small).collect()]
    assert labels == sorted(labels)
