"""A history of every landing per service-month, to audit re-deliveries and reruns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..layout import LakeLayout
from ..schemas import LANDING_HISTORY, MONTH_COL, SERVICE_COL
from ..sinks.tables import publish, register_table
from ..sinks.versions import VersionedFolder
from .jobs import land_file, land_requests


def record_landings(spark: SparkSession, layout: LakeLayout, status: DataFrame) -> str:
    """Add the outcome of one landing job to the history table and return the table's name.

    ``status`` has (request_id, service, source_month, status, rows) and ``turn``, the order in which the
    job took its requests. Each service-month's landings are numbered on from those before. The job's
    entries are a partition of their own, so no earlier entry is written again.
    """
    keys = [SERVICE_COL, MONTH_COL]
    before = spark.table(register_table(spark, layout, LANDING_HISTORY)).groupBy(*keys).agg(F.max("landing_no").alias("last"))
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy("turn"))
    run = VersionedFolder(spark, layout.table_path(LANDING_HISTORY)).latest() + 1
    entries = status.join(before, keys, "left").withColumns({
        "landing_no": turn + F.coalesce("last", F.lit(0)), "landed_at": F.current_timestamp(), "run": F.lit(run).cast("bigint"),
    })
    return publish(spark, entries.select(*LANDING_HISTORY.column_names), layout, LANDING_HISTORY)


def land_requests_with_history(spark: SparkSession, requests: DataFrame, feeds: Mapping[str, DataFrame], layout: LakeLayout) -> str:
    """Land all valid requests (see :func:`land_requests`); each has its own entries, in order of submission."""
    status = land_requests(spark, requests, feeds, layout)
    turns = requests.select("request_id", F.struct("submitted_at", "request_id").alias("turn"))
    return record_landings(spark, layout, status.join(turns, "request_id"))


def land_file_with_history(spark: SparkSession, feed: DataFrame, service: str, layout: LakeLayout, source_month: dt.date) -> str:
    """Land one delivered file and add it to the history, as missing if it has no rows."""
    month = source_month.replace(day=1)
    part = land_file(feed, service, layout, month).get(month)
    entry = (None, service, month, "landed" if part else "missing", part.rows if part else 0, 0)
    return record_landings(spark, layout, spark.createDataFrame(
        [entry], "request_id bigint, service string, source_month date, status string, rows bigint, turn int"))
