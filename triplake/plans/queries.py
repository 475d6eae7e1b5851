"""Ready-to-run jobs and reports over a folder of input tables.

Each function takes a session and a folder holding the feed tables
(``yellow_trips``, ``green_trips``, and where needed ``yellow_redelivered``,
``run_requests`` and ``layer_docs``, one Parquet file each) and returns a
DataFrame. Functions that write build a fresh lake under the session's shared
folder (``spark.checkpoint.dir``) and return what they read back from it, so a
run never disturbs another.

The parameters the scheduled job uses (months January to May 2023, both
services) are the defaults here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.aggregates import Sum, summarize, trips
from ..layout import LakeLayout, fresh_layout
from ..operators import audits, indicators, quotes
from ..operators.refine import harmonize_services, refine_services, rejected_rows, union_services
from ..schemas import MONTH_COL, MONTHLY_AMOUNT, PUBLISHED_TABLES, REFINED_TRIPS, TRIP_SUMS, YELLOW
from ..sinks.tables import create_table, ensure_database, read_version, restore_version
from ..sources import raw as raw_layer
from ..sources.docs import comments_by_table, resolve_comments
from ..sources.feeds import enforce_schema, read_feed_tables
from ..sources.requests import rejected_requests as requests_rejected
from ..sources.requests import source_manifest as requests_manifest
from . import history, jobs, refresh

JOB_START = "01/01/2023"
JOB_END = "01/05/2023"
JOB_SERVICES = ("green", "yellow")
REDELIVERED_MONTH = dt.date(2023, 1, 1)
REVISED_MONTH = dt.date(2023, 4, 1)
WITHDRAWN_MONTH = dt.date(2023, 3, 1)
NEWEST_MONTH = dt.date(2023, 6, 1)


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_feed_tables(spark, data_dir)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _refined(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine_services(_feeds(spark, data_dir))


# Reports over the refined trips -------------------------------------------------------


def monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip total per pickup month and service, without writing anything."""
    return indicators.monthly_amount(_refined(spark, data_dir)).orderBy("trip_month", "service")


def hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers per trip by pickup hour, all services and dates, without writing anything."""
    return indicators.hourly_passengers(_refined(spark, data_dir)).orderBy("pickup_hour")


def monthly_amount_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip total and trips per pickup month, service and provider, to compare providers."""
    return indicators.monthly_amount_by_vendor(_refined(spark, data_dir))


def hourly_passengers_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers and trips by pickup hour, separately for each service."""
    return indicators.hourly_passengers_by_service(_refined(spark, data_dir))


def monthly_revenue_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total collected and trips per pickup month and service (monthly sums, unrounded)."""
    return indicators.monthly_revenue_by_service(_refined(spark, data_dir))


def hourly_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers and trips per pickup hour within every pickup month."""
    return indicators.hourly_profile_by_month(_refined(spark, data_dir))


def weekday_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean passengers by ISO day of week and pickup hour, all months pooled."""
    return indicators.weekday_hourly_profile(_refined(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and amount collected per pickup day and service, to spot gaps and spikes."""
    return indicators.daily_trip_counts(_refined(spark, data_dir))


def zone_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip total and trips per service, pickup zone and pickup month."""
    refined = refine_services(_feeds(spark, data_dir), extra_columns=["PULocationID"])
    return indicators.zone_monthly_amount(refined)


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest routes between zones per pickup month and service."""
    refined = refine_services(_feeds(spark, data_dir), extra_columns=["PULocationID", "DOLocationID"])
    return indicators.busiest_routes(refined)


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every source field per service and file month, to see when a feed stops sending one."""
    return audits.feed_completeness(_feeds(spark, data_dir))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the second delivery of yellow April 2023 removes, adds and changes, trip by trip."""
    first = _feeds(spark, data_dir)[YELLOW].where(F.col(MONTH_COL) == REVISED_MONTH)
    return audits.delivery_changes(first, _table(spark, data_dir, "yellow_revised"), YELLOW)


def zone_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean passengers per pickup zone and hour, to see where and when demand peaks."""
    refined = refine_services(_feeds(spark, data_dir), extra_columns=["PULocationID"])
    return indicators.zone_hourly_profile(refined)


def vendor_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and rejected per service, file month and provider."""
    return audits.vendor_quality_summary(_feeds(spark, data_dir))


def monthly_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of trip total with exact trip counts per month and service."""
    return indicators.monthly_amount_quantiles(_refined(spark, data_dir))


def service_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """First business question: yellow mean trip total per month, January to May 2023."""
    result = indicators.service_monthly_amount(
        _refined(spark, data_dir), YELLOW, dt.date(2023, 1, 1), dt.date(2023, 5, 1)
    )
    return result.orderBy("month_label")


def month_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second business question: mean passengers and trips per pickup hour in May 2023."""
    return indicators.month_hourly_profile(_refined(spark, data_dir), 2023, 5).orderBy("pickup_hour")


def harmonize_services_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip of both services in the refined shape, before the quality filter."""
    return harmonize_services(_feeds(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and rejected by the quality filter per service and file month."""
    return audits.quality_summary(_feeds(spark, data_dir))


def month_source_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined trips whose pickup month differs from their file month."""
    return audits.month_source_mismatch(_refined(spark, data_dir))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated records per service and file month, which the refined layer keeps."""
    return audits.duplicate_trips(_feeds(spark, data_dir))


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined trips with negative, zero or over-a-day durations per partition."""
    return audits.duration_anomalies(_refined(spark, data_dir))


def enforce_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected yellow delivery bound to the yellow schema by column name."""
    return enforce_schema(_table(spark, data_dir, "yellow_redelivered"), YELLOW)


def quote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote each trip of June 2023 from what trips of the months before cost."""
    trips = refine_services(_feeds(spark, data_dir), extra_columns=["PULocationID", "DOLocationID", "trip_distance"]).select(
        "service", "pickup_ts", F.col("PULocationID").cast("bigint").alias("pickup_zone"), F.col("DOLocationID").cast("bigint").alias("dropoff_zone"),
        F.col("trip_distance").cast("double").alias("trip_distance"), "total_amount", MONTH_COL,
    )
    card = quotes.fare_card(trips.where(F.col(MONTH_COL) < NEWEST_MONTH))
    return quotes.quote_trips(trips.where(F.col(MONTH_COL) == NEWEST_MONTH).drop(MONTH_COL), card)


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once on each day, and when, per service, to size the fleet."""
    return indicators.trips_in_progress(_refined(spark, data_dir))


# Landing requests ------------------------------------------------------------------------


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (request, service, month) asked for by a valid landing request."""
    return requests_manifest(_table(spark, data_dir, "run_requests"))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing requests that cannot run, with the first rule each breaks."""
    return requests_rejected(_table(spark, data_dir, "run_requests"))


def request_landing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested service-month with whether its file exists and how many rows it holds."""
    manifest = requests_manifest(_table(spark, data_dir, "run_requests"))
    feeds = _feeds(spark, data_dir)
    counts = raw_layer.landed_counts(feeds["yellow"], "yellow").unionByName(
        raw_layer.landed_counts(feeds["green"], "green")
    )
    return raw_layer.landing_status(manifest, counts).select("request_id", "service", MONTH_COL, "status", "rows")


def land_requested_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every month asked for by a valid request; returns the raw content per service-month.

    Invalid requests and missing months are appended to the lake's reports.
    """
    layout = fresh_layout(spark, prefix="requests")
    jobs.land_requests(spark, _table(spark, data_dir, "run_requests"), _feeds(spark, data_dir), layout)
    return raw_layer.raw_content(spark, {s: layout.raw_path(s) for s in ("yellow", "green")})


# Layer jobs ---------------------------------------------------------------------------


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land January to May 2023 of both services and report each month's status."""
    layout = fresh_layout(spark, prefix="land")
    return jobs.land_range(spark, _feeds(spark, data_dir), layout, JOB_START, JOB_END, JOB_SERVICES)


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "layer_docs")


def _build_refined(spark: SparkSession, data_dir: str, prefix: str) -> LakeLayout:
    layout = fresh_layout(spark, prefix=prefix)
    jobs.refine_job(spark, layout, sources=_feeds(spark, data_dir), docs=_docs(spark, data_dir))
    return layout


def _land_and_refine(spark: SparkSession, data_dir: str, prefix: str) -> LakeLayout:
    """A lake with every month of both feeds landed and refined from the raw layer."""
    layout = fresh_layout(spark, prefix=prefix)
    for service, feed in _feeds(spark, data_dir).items():
        jobs.land_file(feed, service, layout)
    jobs.refine_job(spark, layout, docs=_docs(spark, data_dir))
    return layout


def refine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refined table from both feeds and return its content."""
    layout = _build_refined(spark, data_dir, "refine")
    return jobs.read_refined(spark, layout)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows the quality filter drops, with their reason, apart from the refined table."""
    layout = fresh_layout(spark, prefix="rejected")
    rejected = rejected_rows(_feeds(spark, data_dir))
    (
        rejected.hint("rebalance", "service", MONTH_COL).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("service", MONTH_COL).parquet(layout.rejected_path)
    )
    back = spark.read.schema(rejected.schema).parquet(layout.rejected_path)
    return back.select(*rejected.columns)


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and pickup span of every partition of a freshly written refined table."""
    layout = _build_refined(spark, data_dir, "inventory")
    return audits.partition_inventory(jobs.read_refined(spark, layout))


def publish_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refined table, then publish the monthly amount table; returns it ordered."""
    layout = _build_refined(spark, data_dir, "publish_amount")
    table = jobs.publish_monthly_amount(spark, layout, _docs(spark, data_dir))
    return spark.table(table).orderBy("trip_month", "service")


def publish_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refined table, then publish the hourly passengers table; returns it ordered."""
    layout = _build_refined(spark, data_dir, "publish_hourly")
    table = jobs.publish_hourly_passengers(spark, layout, _docs(spark, data_dir))
    return spark.table(table).orderBy("pickup_hour")


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled job for January to May 2023: land, refine, publish; returns the monthly table."""
    layout = fresh_layout(spark, prefix="e2e")
    feeds, docs = _feeds(spark, data_dir), _docs(spark, data_dir)
    jobs.run_end_to_end(spark, feeds, layout, JOB_START, JOB_END, JOB_SERVICES, docs)
    return spark.table(layout.table_name(MONTHLY_AMOUNT)).orderBy("trip_month", "service")


def refine_one_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine both services, then reread every landed green month alone; returns the whole table."""
    layout = _land_and_refine(spark, data_dir, "one_service")
    jobs.refine_job(spark, layout, services=["green"], docs=_docs(spark, data_dir))
    return jobs.read_refined(spark, layout)


def reland_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all yellow months, then land the corrected January file over them."""
    layout = fresh_layout(spark, prefix="reland")
    yellow = _feeds(spark, data_dir)["yellow"]
    jobs.land_file(yellow, YELLOW, layout)
    jobs.land_file(_table(spark, data_dir, "yellow_redelivered"), YELLOW, layout, REDELIVERED_MONTH)
    content = raw_layer.raw_content(spark, {YELLOW: layout.raw_path(YELLOW)})
    return content.select(MONTH_COL, "rows")


def _reprocess(spark: SparkSession, data_dir: str, prefix: str) -> LakeLayout:
    layout = _land_and_refine(spark, data_dir, prefix)
    jobs.land_file(_table(spark, data_dir, "yellow_redelivered"), YELLOW, layout, REDELIVERED_MONTH)
    jobs.refine_job(spark, layout, services=[YELLOW], months=[REDELIVERED_MONTH], docs=_docs(spark, data_dir))
    return layout


def reprocess_redelivered_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-land the corrected yellow January and rebuild only that refined partition."""
    layout = _reprocess(spark, data_dir, "reprocess")
    return jobs.read_refined(spark, layout)


def redelivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the corrected month, then republish both trusted tables."""
    layout = _reprocess(spark, data_dir, "refresh")
    monthly, _ = jobs.publish_job(spark, layout, _docs(spark, data_dir))
    return spark.table(monthly).orderBy("trip_month", "service")


def evolved_lake(spark: SparkSession, data_dir: str) -> LakeLayout:
    """A lake whose refined table gained ``cbd_congestion_fee`` with the corrected January."""
    layout = _build_refined(spark, data_dir, "evolve")
    redelivered = _table(spark, data_dir, "yellow_redelivered")
    jobs.refine_job(
        spark, layout, services=[YELLOW], sources={YELLOW: redelivered},
        docs=_docs(spark, data_dir), extra_columns=["cbd_congestion_fee"],
    )
    return layout


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corrected January as a batch that brings ``cbd_congestion_fee`` into the table."""
    return jobs.read_refined(spark, evolved_lake(spark, data_dir))


def table_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the documentation in force and attach it to the three published tables."""
    layout = fresh_layout(spark, prefix="comments")
    resolved = resolve_comments(_docs(spark, data_dir))
    comments = comments_by_table(resolved)
    for spec in PUBLISHED_TABLES:
        ensure_database(spark, layout.database(spec.layer), layout.database_path(spec.layer))
        create_table(spark, layout.table_name(spec), spec, comments.get(spec.key, {None: ""}), layout.table_path(spec))
    return resolved.select("table_name", "column_name", "comment")


# Later changes to a lake ------------------------------------------------------------------


def incremental_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct two months and refresh both indicators from stored sums; returns the sums.

    Only the corrected months are read again.
    """
    layout, docs = _land_and_refine(spark, data_dir, "incremental"), jobs.Documentation(_docs(spark, data_dir))
    refresh.refresh_indicators(spark, layout, docs)
    jobs.land_file(_table(spark, data_dir, "yellow_redelivered"), YELLOW, layout, REDELIVERED_MONTH)
    jobs.land_file(_table(spark, data_dir, "yellow_revised"), YELLOW, layout, REVISED_MONTH)
    refresh.refresh(spark, layout, docs)
    return spark.table(layout.table_name(TRIP_SUMS)).select(
        "service", MONTH_COL, "trip_month", "pickup_hour", "trip_count", "passenger_sum", "amount_sum"
    )


def rollback_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace two months of the refined table, undo the second change, and summarise all four versions."""
    layout = _build_refined(spark, data_dir, "rollback")
    for name in ("yellow_redelivered", "yellow_revised"):
        jobs.refine_job(spark, layout, [YELLOW], sources={YELLOW: _table(spark, data_dir, name)}, docs=_docs(spark, data_dir))
    last = restore_version(spark, layout, REFINED_TRIPS, 2)
    versions = [read_version(spark, layout, REFINED_TRIPS, v).withColumn("version", F.lit(v)) for v in range(1, last + 1)]
    return summarize(
        union_services(versions), ["version", "service", MONTH_COL], trip_count=trips(), amount_sum=Sum("total_amount")
    )


def withdraw_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take yellow March 2023 out of every layer of a finished lake; returns the monthly table, ordered."""
    layout, docs = _land_and_refine(spark, data_dir, "withdraw"), _docs(spark, data_dir)
    jobs.publish_job(spark, layout, docs)
    refresh.withdraw_month(spark, layout, YELLOW, WITHDRAWN_MONTH, docs)
    return spark.table(layout.table_name(MONTHLY_AMOUNT)).orderBy("trip_month", "service")


def landing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all valid requests, then two corrected months; returns every landing of every service-month."""
    layout = fresh_layout(spark, prefix="history")
    history.land_requests_with_history(spark, _table(spark, data_dir, "run_requests"), _feeds(spark, data_dir), layout)
    history.land_file_with_history(spark, _table(spark, data_dir, "yellow_redelivered"), YELLOW, layout, REDELIVERED_MONTH)
    table = history.land_file_with_history(spark, _table(spark, data_dir, "yellow_revised"), YELLOW, layout, REVISED_MONTH)
    return spark.table(table).select("service", MONTH_COL, "landing_no", "request_id", "landed_at", "status", "rows")
