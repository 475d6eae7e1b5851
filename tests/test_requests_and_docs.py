"""Landing requests (validation, manifest, rejections) and documentation comments."""

from __future__ import annotations

import datetime as dt

from triplake.sources.docs import resolve_comments
from triplake.sources.requests import REQUEST_COLUMNS, rejected_requests, source_manifest

T0 = dt.datetime(2023, 7, 1, 12, 0)

# Landing requests made up for the tests, including malformed dates and service lists.
REQUESTS = [
    (1, T0, "01/01/2023", "01/03/2023", ["green", "yellow"]),
    (2, T0, "2022-11", "2023-02", None),
    (3, T0, " 2023-05 ", "2023-05", []),
    (4, T0, "2023-05", "2023-04", ["yellow"]),
    (5, T0, "2023-13", "2024-01", ["green"]),
    (6, T0, "", "2023-02", ["yellow"]),
    (7, T0, None, "2023-02", ["yellow"]),
    (8, T0, "2023-04", "2023-06", ["fhv"]),
    (9, T0, "2023-01", "2023-01", ["Yellow ", " yellow"]),
    (10, T0, "2022-12", "2023-01", ["yellow", None]),
    (11, T0, "2023-02", "2023-02", [None]),
    (12, T0, "31/02/2023", "2023-03", ["green"]),
    (13, T0, "2023-06", "2023-05", ["fhv"]),
]


def _requests(spark):
    return spark.createDataFrame(REQUESTS, REQUEST_COLUMNS)


def test_rejected_requests_reasons_in_rule_order(spark):
    got = {r.request_id: r.reason for r in rejected_requests(_requests(spark)).collect()}
    assert got == {
        4: "reversed_range", 5: "bad_date", 6: "bad_date", 7: "bad_date", 8: "unknown_service",
        12: "bad_date", 13: "reversed_range",
    }


def test_source_manifest_expansion(spark):
    rows = source_manifest(_requests(spark)).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r.request_id, set()).add((r.service, r.source_month))
    assert by_request[1] == {(s, dt.date(2023, m, 1)) for s in ("green", "yellow") for m in (1, 2, 3)}
    assert len(by_request[2]) == 8  # four months across the year end, both services
    assert by_request[3] == {("yellow", dt.date(2023, 5, 1)), ("green", dt.date(2023, 5, 1))}
    assert by_request[9] == {("yellow", dt.date(2023, 1, 1))}
    assert by_request[10] == {("yellow", dt.date(2022, 12, 1)), ("yellow", dt.date(2023, 1, 1))}
    assert len(by_request[11]) == 2
    assert sum(1 for r in rows if r.request_id == 9) == 1


def test_every_request_is_either_listed_or_rejected(spark):
    requests = _requests(spark)
    listed = {r.request_id for r in source_manifest(requests).select("request_id").distinct().collect()}
    rejected = {r.request_id for r in rejected_requests(requests).collect()}
    assert listed.isdisjoint(rejected)
    assert listed | rejected == {r[0] for r in REQUESTS}


DOCS = [
    # Made-up documentation rows: a quote, an accent, line breaks and tabs, a revision tie.
    (1, "refined.trips", None, "Trips\n  of the lake's  layers", dt.datetime(2023, 1, 1)),
    (2, "refined.trips", "vendor_id", "Provider\n\tcode", dt.datetime(2023, 1, 1)),
    (3, "refined.trips", "vendor_id", "Older text", dt.datetime(2022, 1, 1)),
    (4, "refined.trips", "service", "Serviço 'a'", dt.datetime(2023, 1, 2)),
    (5, "refined.trips", "service", "Tie loses", dt.datetime(2023, 1, 2)),
    (6, "refined.trips", "trip_distance", "not a column", dt.datetime(2023, 1, 2)),
    (7, "trusted.monthly_amount", "avg_amount", "  Mean  ", dt.datetime(2023, 1, 2)),
]


def test_resolve_comments(spark):
    docs = spark.createDataFrame(
        DOCS, "doc_id bigint, table_name string, column_name string, note string, revised_at timestamp"
    )
    got = {(r.table_name, r.column_name): r.comment for r in resolve_comments(docs).collect()}
    assert got[("refined.trips", None)] == "Trips\n  of the lake's  layers"
    assert got[("refined.trips", "vendor_id")] == "Provider code"
    assert got[("refined.trips", "service")] == "Tie loses"
    assert got[("refined.trips", "pickup_ts")] is None
    assert ("refined.trips", "trip_distance") not in got
    assert got[("trusted.monthly_amount", None)] == ""
    assert got[("trusted.monthly_amount", "avg_amount")] == "Mean"
    assert got[("trusted.hourly_passengers", None)] == ""
    assert len(got) == 19
