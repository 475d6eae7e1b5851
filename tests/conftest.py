from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession

from triplake.schemas import MONTH_COL, feed_schema
from triplake.streaming.jobs import feed_file_schema


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("triplake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="triplake-tests-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="triplake-test-")


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def feed_frame(spark: SparkSession, service: str, rows: list[dict]) -> DataFrame:
    """A feed-shaped frame (declared fields plus source_month) from short trip dicts.

    Keys: vendor_id, pickup, dropoff, passengers, total, source_month and
    optionally zone; other feed fields are NULL.
    """
    prefix = "tpep" if service == "yellow" else "lpep"
    names = feed_file_schema(service).fieldNames()
    out = []
    for r in rows:
        values = dict.fromkeys(names)
        values["VendorID"] = r.get("vendor_id")
        values[f"{prefix}_pickup_datetime"] = ts(r.get("pickup"))
        values[f"{prefix}_dropoff_datetime"] = ts(r.get("dropoff"))
        values["passenger_count"] = r.get("passengers")
        values["total_amount"] = r.get("total")
        values["PULocationID"] = r.get("zone")
        values[MONTH_COL] = day(r["source_month"])
        out.append(tuple(values[n] for n in names))
    return spark.createDataFrame(out, feed_file_schema(service))


# The fifteen golden trips, made up for the tests: one per filter branch and quirk
# (label, service, source month, vendor, pickup, drop-off, passengers, total).
GOLDEN = [
    (1, "yellow", "2023-01-01", 1, "2023-01-10 08:05:00", "2023-01-10 08:20:00", 1.0, 10.00),
    (2, "yellow", "2023-01-01", 2, "2023-01-10 08:40:00", "2023-01-10 09:02:00", 2.0, 20.50),
    (3, "yellow", "2023-01-01", 2, "2023-01-10 08:40:00", "2023-01-10 09:02:00", 2.0, 20.50),
    (4, "yellow", "2023-01-01", 1, "2008-12-31 23:10:00", "2008-12-31 23:30:00", 1.0, 7.00),
    (5, "yellow", "2023-04-01", 1, "2023-04-30 23:50:00", "2023-05-01 00:10:00", 4.0, 30.00),
    (6, "yellow", "2023-05-01", 2, "2023-05-31 23:55:00", "2023-06-01 00:15:00", 3.0, 40.00),
    (7, "green", "2023-05-01", 2, "2023-05-01 00:00:00", "2023-05-01 00:09:00", 1.0, 1.00),
    (8, "green", "2023-05-01", None, "2023-05-02 00:30:00", "2023-05-02 00:20:00", 2.0, 1.51),
    (9, "yellow", "2023-01-01", 1, "2023-01-11 10:00:00", "2023-01-11 10:10:00", 0.0, 9.00),
    (10, "yellow", "2023-01-01", 1, "2023-01-11 10:00:00", "2023-01-11 10:10:00", None, 9.00),
    (11, "green", "2023-05-01", 2, "2023-05-03 10:00:00", "2023-05-03 10:10:00", 1.0, 0.00),
    (12, "green", "2023-05-01", 2, "2023-05-03 10:00:00", "2023-05-03 10:10:00", 1.0, -5.00),
    (13, "yellow", "2023-01-01", 1, None, "2023-01-11 10:10:00", 1.0, 9.00),
    (14, "green", "2023-05-01", 2, "2023-05-03 10:00:00", None, 1.0, 9.00),
    (15, "yellow", "2023-01-01", 1, "2023-01-11 10:00:00", "2023-01-11 10:10:00", float("nan"), 9.00),
]


def golden_feeds(spark: SparkSession, ids=None) -> dict[str, DataFrame]:
    feeds = {}
    for service in ("yellow", "green"):
        rows = [
            dict(vendor_id=v, pickup=p, dropoff=d, passengers=n, total=t, source_month=m, zone=i)
            for (i, s, m, v, p, d, n, t) in GOLDEN
            if s == service and (ids is None or i in ids)
        ]
        feeds[service] = feed_frame(spark, service, rows)
    return feeds


@pytest.fixture()
def golden(spark) -> dict[str, DataFrame]:
    return golden_feeds(spark)


def feed_only(df: DataFrame, service: str) -> DataFrame:
    """Drop source_month so a frame looks like a bare monthly file."""
    return df.select(*feed_schema(service).fieldNames())
