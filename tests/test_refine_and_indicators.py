"""Golden trips through refine and the four indicators, plus the laws between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from triplake.operators import audits, indicators
from triplake.operators.refine import harmonize_services, refine_services, rejected_rows
from triplake.schemas import REFINED_COLUMNS


def _zones(df):
    return sorted(r.zone for r in df.select(F.col("PULocationID").alias("zone")).collect())


def test_quality_filter_keeps_exactly_the_valid_golden_trips(golden):
    refined = refine_services(golden, extra_columns=["PULocationID"])
    assert _zones(refined) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_refined_shape_and_true_dropoff(golden):
    refined = refine_services(golden)
    assert refined.columns == REFINED_COLUMNS
    assert dict(refined.dtypes)["pickup_ts"] == "timestamp_ntz"
    row = refined.where(F.col("total_amount") == 20.5).first()
    assert row.dropoff_ts == dt.datetime(2023, 1, 10, 9, 2)
    assert (row.pickup_hour, row.pickup_minute, row.dropoff_hour, row.dropoff_minute) == (8, 40, 9, 2)


def test_rejected_reasons_and_partition_of_rows(golden):
    rejected = rejected_rows(golden)
    by_reason = sorted(r.reason for r in rejected.collect())
    assert by_reason == ["amount", "amount", "dropoff", "passengers", "passengers", "passengers", "pickup"]
    nan_row = [r for r in rejected.collect() if r.reason == "passengers" and r.passenger_count is None]
    assert len(nan_row) == 2
    assert rejected.count() + refine_services(golden).count() == harmonize_services(golden).count() == 15


def test_monthly_amount_golden(golden):
    got = indicators.monthly_amount(refine_services(golden)).orderBy("trip_month", "service").collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2008, 12, 1), "yellow", 7.0),
        (dt.date(2023, 1, 1), "yellow", 17.0),
        (dt.date(2023, 4, 1), "yellow", 30.0),
        (dt.date(2023, 5, 1), "green", 1.26),
        (dt.date(2023, 5, 1), "yellow", 40.0),
    ]


def test_hourly_passengers_golden(golden):
    got = indicators.hourly_passengers(refine_services(golden)).orderBy("pickup_hour").collect()
    assert [tuple(r) for r in got] == [(0, 1.5), (8, 1.67), (23, 2.67)]


def test_service_monthly_amount_golden(golden):
    got = indicators.service_monthly_amount(
        refine_services(golden), "yellow", dt.date(2023, 1, 1), dt.date(2023, 5, 1)
    ).orderBy("month_label").collect()
    assert [tuple(r) for r in got] == [("2023-01", 17.0), ("2023-04", 30.0), ("2023-05", 40.0)]


def test_month_hourly_profile_golden_and_count_law(golden):
    refined = refine_services(golden)
    got = indicators.month_hourly_profile(refined, 2023, 5).orderBy("pickup_hour").collect()
    assert [tuple(r) for r in got] == [(0, 1.5, 2), (23, 3.0, 1)]
    in_may = refined.where(
        (F.col("pickup_ts") >= F.lit("2023-05-01").cast("timestamp_ntz"))
        & (F.col("pickup_ts") < F.lit("2023-06-01").cast("timestamp_ntz"))
    ).count()
    assert sum(r.trip_count for r in got) == in_may


def test_hourly_profile_by_month_contains_the_may_profile(golden):
    refined = refine_services(golden)
    may = indicators.hourly_profile_by_month(refined).where(F.col("trip_month") == dt.date(2023, 5, 1))
    assert sorted(tuple(r)[1:] for r in may.collect()) == [(0, 1.5, 2), (23, 3.0, 1)]


def test_audits_on_golden(golden):
    refined = refine_services(golden)
    summary = {(r.service, r.source_month): tuple(r)[2:] for r in audits.quality_summary(golden).collect()}
    assert summary[("yellow", dt.date(2023, 1, 1))] == (8, 4, 4)
    assert summary[("green", dt.date(2023, 5, 1))] == (5, 2, 3)
    mismatch = {tuple(r) for r in audits.month_source_mismatch(refined).collect()}
    assert ("yellow", dt.date(2023, 1, 1), dt.date(2008, 12, 1), 1) in mismatch
    assert ("yellow", dt.date(2023, 4, 1), dt.date(2023, 4, 1), 1) not in mismatch
    durations = {(r.service, r.source_month): tuple(r)[2:] for r in audits.duration_anomalies(refined).collect()}
    assert durations[("green", dt.date(2023, 5, 1))] == (2, 1, 0, 0)
    # Without the labelling zone column, trips 2 and 3 are exact copies.
    bare = {s: df.drop("PULocationID") for s, df in golden.items()}
    dup = {(r.service, r.source_month): tuple(r)[2:] for r in audits.duplicate_trips(bare).collect()}
    assert dup[("yellow", dt.date(2023, 1, 1))] == (8, 7, 1)
    assert dup[("green", dt.date(2023, 5, 1))] == (5, 5, 0)


def test_service_order_does_not_matter(golden):
    a = indicators.monthly_amount(refine_services(golden)).collect()
    b = indicators.monthly_amount(refine_services({"green": golden["green"], "yellow": golden["yellow"]})).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_busiest_routes_and_completeness_on_given_trips(spark, sf_small):
    import duckdb

    from triplake.plans import queries

    got = [tuple(r) for r in queries.busiest_routes(spark, sf_small).orderBy("trip_month", "service", "rank").collect()]
    want = duckdb.sql(f"""
        with trips as (
          select 'yellow' service, tpep_pickup_datetime p, tpep_dropoff_datetime d, passenger_count n, total_amount a, PULocationID f, DOLocationID t
          from '{sf_small}/yellow_trips.parquet'
          union all select 'green', lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, total_amount, PULocationID, DOLocationID
          from '{sf_small}/green_trips.parquet'),
        routes as (select date_trunc('month', p)::date m, service, f, t, count(*) k from trips
          where n > 0 and a > 0 and p is not null and d is not null and f is not null and t is not null group by all)
        select m, service, row_number() over (partition by m, service order by k desc, f, t) r, f, t, k from routes
        qualify r <= 10 order by m, service, r""").fetchall()
    assert [r[:6] for r in got] == want and all(r[6] > 0 for r in got)
    rows = queries.feed_completeness(spark, sf_small).collect()
    assert {(r.service, r.field) for r in rows if r.missing == r.rows} >= {("green", "ehail_fee")}
    fields = {s: len({r.field for r in rows if r.service == s}) for s in ("yellow", "green")}
    assert fields == {"yellow": 19, "green": 20}
    total, missing = duckdb.sql(f"select count(*), count(*) - count(passenger_count) from '{sf_small}/yellow_trips.parquet'").fetchall()[0]
    mine = [r for r in rows if (r.service, r.field) == ("yellow", "passenger_count")]
    assert (sum(r.rows for r in mine), sum(r.missing for r in mine)) == (total, missing)


def test_duplicates_are_found_in_tasks_of_bounded_size(golden, monkeypatch, capsys):
    monkeypatch.setattr(audits, "ROWS_PER_TASK", 3)
    found = audits.duplicate_rows(golden["yellow"], "yellow")
    found.explain()
    assert ", 4), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sum(r.rows for r in found.collect()) == 10
