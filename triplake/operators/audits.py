"""Audit reports on what the refine step reads, keeps and lets through.

They answer the questions a data team asks before trusting the indicators:
how many rows each file brought and how many the filter dropped, how many
exact copies a file holds, which trips landed in another month's file, and how
many kept trips have implausible durations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import count_if, month_start
from ..schemas import DROPOFF_CANDIDATES, MONTH_COL, PICKUP_CANDIDATES, SERVICE_COL, SERVICES, feed_schema
from ..sources.feeds import enforce_schema
from .refine import harmonize_services, refined_passes, union_services


#: Rows, on average, that one task groups to find equal ones.
ROWS_PER_TASK = 250_000


def _rows():
    return F.count(F.lit(1))


def quality_summary(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows read, kept and rejected by the quality filter per service and file month."""
    harmonized = harmonize_services(feeds)
    return (
        harmonized.groupBy(SERVICE_COL, MONTH_COL)
        .agg(_rows().alias("rows_read"), count_if(refined_passes()).alias("rows_kept"))
        .withColumn("rows_rejected", F.col("rows_read") - F.col("rows_kept"))
    )


def duplicate_rows(feed: DataFrame, service: str) -> DataFrame:
    """Rows, distinct rows and extra copies per file month of one feed.

    Two rows are equal when every column is equal, NULL matching NULL, which is
    exactly how grouping compares keys. Rows are dealt to as many tasks as their
    number asks for before they are grouped, so that a task holds few distinct
    records however large the feed and its files are; copies of one record take
    no memory. The second aggregation runs over one row per distinct record.
    """
    dealt = feed.repartition(feed.count() // ROWS_PER_TASK + 1, *feed.columns)
    copies = dealt.groupBy(*feed.columns).agg(_rows().alias("_copies"))
    return (
        copies.groupBy(F.col(MONTH_COL).cast("date").alias(MONTH_COL))
        .agg(F.sum("_copies").alias("rows"), _rows().alias("distinct_rows"))
        .select(
            F.lit(service).alias(SERVICE_COL), MONTH_COL, "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
        )
    )


def duplicate_trips(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeated records in each source file of every service."""
    return union_services(duplicate_rows(feeds[s], s) for s in SERVICES if s in feeds)


def duration_anomalies(refined: DataFrame) -> DataFrame:
    """Refined trips per partition with negative, zero or over-a-day durations."""
    pickup, dropoff = F.col("pickup_ts"), F.col("dropoff_ts")
    return refined.groupBy(SERVICE_COL, MONTH_COL).agg(
        _rows().alias("trip_count"),
        count_if(dropoff < pickup).alias("negative"),
        count_if(dropoff == pickup).alias("zero"),
        count_if(dropoff > pickup + F.expr("INTERVAL 24 HOURS")).alias("over_day"),
    )


def month_source_mismatch(refined: DataFrame) -> DataFrame:
    """Refined trips whose pickup month differs from their file month: late, early and stray rows."""
    trip_month = month_start(F.col("pickup_ts"))
    return (
        refined.where(trip_month != F.col(MONTH_COL))
        .groupBy(SERVICE_COL, MONTH_COL, trip_month.alias("trip_month"))
        .agg(_rows().alias("trip_count"))
    )


def partition_inventory(refined: DataFrame) -> DataFrame:
    """Size and pickup span of every (service, file month) partition of the refined table."""
    return refined.groupBy(SERVICE_COL, MONTH_COL).agg(
        _rows().alias("trip_count"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"),
    )


def vendor_quality_summary(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows read, kept and rejected per service, file month and provider (NULL provider is a group).

    Points at the provider whose records the quality filter drops.
    """
    harmonized = harmonize_services(feeds)
    return (
        harmonized.groupBy(SERVICE_COL, MONTH_COL, "vendor_id")
        .agg(_rows().alias("rows_read"), count_if(refined_passes()).alias("rows_kept"))
        .withColumn("rows_rejected", F.col("rows_read") - F.col("rows_kept"))
    )


def feed_completeness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, and rows without a value (NULL or NaN), per service, file month and source field."""
    reports = []
    for service, feed in feeds.items():
        fields = [f for f in feed.schema.fields if f.name != MONTH_COL]
        absent = {
            f.name: F.col(f.name).isNull() | F.isnan(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name).isNull()
            for f in fields
        }
        counts = feed.groupBy(F.col(MONTH_COL).cast("date").alias(MONTH_COL)).agg(
            _rows().alias("rows"),
            F.array(*(F.struct(F.lit(name).alias("field"), count_if(gone).alias("missing")) for name, gone in absent.items())).alias("counts"),
        )
        reports.append(counts.select(F.lit(service).alias(SERVICE_COL), MONTH_COL, "rows", F.inline("counts")))
    return union_services(reports).select(SERVICE_COL, MONTH_COL, "field", "rows", "missing")


def delivery_changes(first: DataFrame, second: DataFrame, service: str) -> DataFrame:
    """Trips that a second delivery of a month removes, adds or changes, before it replaces the first.

    Rows equal in every feed field pair off one to one between the deliveries (NULL matches NULL,
    and NaN counts as NULL). The rest is counted per trip, known by its provider, times and zones:
    a row left over on both sides is a change. Equal rows are summed inside each task, so only
    distinct rows are shuffled, and only those left over a second time.
    """
    fields = feed_schema(service).fieldNames()
    before, after = (
        enforce_schema(delivery, service, keep=()).withColumn("_copies", F.lit(sign)) for delivery, sign in ((first, -1), (second, 1))
    )
    left_over = before.unionByName(after).groupBy(*fields).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
    pickup, dropoff = (next(c for c in names if c in fields) for names in (PICKUP_CANDIDATES, DROPOFF_CANDIDATES))
    trip = {
        "vendor_id": "VendorID", "pickup_ts": pickup, "dropoff_ts": dropoff, "pickup_zone": "PULocationID", "dropoff_zone": "DOLocationID",
    }
    counts = left_over.groupBy(*(F.col(field).alias(name) for name, field in trip.items())).agg(
        F.sum(F.expr("greatest(-_copies, 0)")).alias("gone"), F.sum(F.expr("greatest(_copies, 0)")).alias("new")
    )
    changed = F.least("gone", "new")
    return counts.select(*trip, (F.col("gone") - changed).alias("removed"), (F.col("new") - changed).alias("added"), changed.alias("changed"))
