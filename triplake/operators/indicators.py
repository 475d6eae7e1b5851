"""Indicators computed from refined trips.

Every indicator is one hash aggregation over few groups (months, services,
hours, zones). Spark aggregates partially inside each scan task before the
shuffle, so the shuffle carries one partial row per group and task, whatever
the data size, and a hot group (a busy zone or month) costs no more than a cold
one. Means are per trip, unweighted, and rounded half up to two places, exactly
(see :mod:`triplake.functions.aggregates`); groups without trips give no row.
Range filters are written on the bare ``pickup_ts`` column so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.aggregates import Mean, Sum, summarize, trips
from ..functions.columns import in_months, iso_weekday, month_label, month_start


def _trip_month() -> Column:
    return month_start(F.col("pickup_ts")).alias("trip_month")


def _hour() -> Column:
    return F.col("pickup_hour").cast("int").alias("pickup_hour")


def monthly_amount(refined: DataFrame) -> DataFrame:
    """Mean trip total per pickup month and service; stray pickups form their own months.

    ``(trip_month, service, avg_amount)``. Pickup month and file month are
    independent: no trip-month condition is turned into a partition filter.
    """
    return summarize(refined, [_trip_month(), "service"], avg_amount=Mean("total_amount"))


def hourly_passengers(refined: DataFrame) -> DataFrame:
    """Mean passengers per trip by pickup hour, all services and dates pooled."""
    return summarize(refined, [_hour()], avg_passengers=Mean("passenger_count"))


def service_monthly_amount(refined: DataFrame, service: str, first: dt.date, last: dt.date) -> DataFrame:
    """Mean trip total per pickup month of one service, months ``first`` to ``last`` inclusive.

    A mean per trip, not a mean of monthly sums. The service test prunes the
    table's service partitions; the month test is a range on ``pickup_ts``.
    """
    kept = refined.where((F.col("service") == service) & in_months(F.col("pickup_ts"), first, last))
    return summarize(kept, [month_label(F.col("pickup_ts")).alias("month_label")], avg_amount=Mean("total_amount"))


def month_hourly_profile(refined: DataFrame, year: int, month: int) -> DataFrame:
    """Mean passengers and trips per pickup hour for one calendar month, all services.

    The month is that of the pickup, whatever the drop-off or file month.
    """
    day = dt.date(year, month, 1)
    kept = refined.where(in_months(F.col("pickup_ts"), day, day))
    return summarize(kept, [_hour()], avg_passengers=Mean("passenger_count"), trip_count=trips())


def monthly_amount_by_vendor(refined: DataFrame) -> DataFrame:
    """Mean total and trips per pickup month, service and provider; NULL provider is a group."""
    return summarize(
        refined, [_trip_month(), "service", "vendor_id"], avg_amount=Mean("total_amount"), trip_count=trips()
    )


def hourly_passengers_by_service(refined: DataFrame) -> DataFrame:
    """Mean passengers and trips by pickup hour, separately for each service."""
    return summarize(refined, ["service", _hour()], avg_passengers=Mean("passenger_count"), trip_count=trips())


def monthly_revenue_by_service(refined: DataFrame) -> DataFrame:
    """Total collected (unrounded) and trips per pickup month and service."""
    return summarize(refined, [_trip_month(), "service"], trip_count=trips(), amount_sum=Sum("total_amount"))


def hourly_profile_by_month(refined: DataFrame) -> DataFrame:
    """Mean passengers and trips per pickup hour within every pickup month."""
    return summarize(refined, [_trip_month(), _hour()], avg_passengers=Mean("passenger_count"), trip_count=trips())


def weekday_hourly_profile(refined: DataFrame) -> DataFrame:
    """Trips and mean passengers by ISO day of week (1 = Monday) and pickup hour."""
    return summarize(
        refined, [iso_weekday(F.col("pickup_ts")).alias("weekday"), _hour()],
        trip_count=trips(), avg_passengers=Mean("passenger_count"),
    )


def daily_trip_counts(refined: DataFrame) -> DataFrame:
    """Trips and amount collected (unrounded) per pickup day and service."""
    return summarize(
        refined, [F.col("pickup_ts").cast("date").alias("pickup_date"), "service"],
        trip_count=trips(), amount_sum=Sum("total_amount"),
    )


def zone_monthly_amount(refined_with_zone: DataFrame) -> DataFrame:
    """Mean total and trips per service, pickup zone and pickup month.

    Takes refined trips that carry ``PULocationID``. One zone holds a large share
    of all trips; partial aggregation keeps its shuffle to one row per task, so
    it needs no salting. A NULL zone is a group of its own.
    """
    return summarize(
        refined_with_zone, ["service", F.col("PULocationID").alias("pickup_zone"), _trip_month()],
        trip_count=trips(), avg_amount=Mean("total_amount"),
    )


def monthly_amount_quantiles(refined: DataFrame, k: int = 2000, salts: int = 32) -> DataFrame:
    """Exact trip count and approximate p50, p90, p99 of trip total per pickup month and service.

    Quantiles come from KLL sketches, which are small and mergeable. Each scan
    task builds one sketch per group; the sketches are merged in two levels,
    first per (group, task number modulo ``salts``) and then per group, so a
    group holding a third of all trips is merged by ``salts`` tasks instead of
    one. With ``k`` = 2000 the rank error is about 0.15% of the group size (99%
    confidence), well inside 1%; a group of at most ``k`` trips is exact. The
    quantiles are values that occur in the group.
    """
    keys = [_trip_month(), "service"]
    partial = refined.groupBy(*keys, (F.spark_partition_id() % salts).alias("_salt")).agg(
        F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_double("total_amount", F.lit(k)).alias("_sketch")
    )
    merged = partial.groupBy("trip_month", "service").agg(
        F.sum("_n").alias("trip_count"), F.kll_merge_agg_double("_sketch").alias("_sketch")
    )
    return merged.select(
        "trip_month", "service", "trip_count",
        *[F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(name)
          for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))],
    )


def zone_hourly_profile(refined_with_zone: DataFrame) -> DataFrame:
    """Trips and mean passengers per pickup zone and pickup hour, all services and months pooled.

    Shows where and when demand peaks. Partial aggregation keeps the busiest
    zone's shuffle to one row per hour and task.
    """
    return summarize(
        refined_with_zone, [F.col("PULocationID").alias("pickup_zone"), _hour()],
        trip_count=trips(), avg_passengers=Mean("passenger_count"),
    )


def busiest_routes(refined_with_zones: DataFrame, most: int = 10) -> DataFrame:
    """The routes with most trips per pickup month and service, with their mean total.

    Takes refined trips that carry ``PULocationID`` and ``DOLocationID``; a route is an ordered
    pair of zones, and trips that lack either are left out. Ties go to the lower pickup zone,
    then the lower drop-off zone. Trips are summed per route before routes are ranked.
    """
    routes = summarize(
        refined_with_zones.where("PULocationID is not null and DOLocationID is not null"),
        [_trip_month(), "service", F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone")],
        trip_count=trips(), avg_amount=Mean("total_amount"),
    )
    order = Window.partitionBy("trip_month", "service").orderBy(F.desc("trip_count"), "pickup_zone", "dropoff_zone")
    return routes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "trip_month", "service", "rank", "pickup_zone", "dropoff_zone", "trip_count", "avg_amount"
    )


def trips_in_progress(refined: DataFrame) -> DataFrame:
    """The most trips under way at once per service and day, and the first moment of that day with so many.

    A trip counts from its pickup up to, but not including, its drop-off; one that ends no later than it
    starts is left out. Starts and ends are first summed per moment. The trips carried over into a day are
    summed over whole days, of which there are few, so running totals are taken within single days only.
    Days on which no trip of the service starts are not listed.
    """
    real = refined.where("dropoff_ts > pickup_ts")
    # Midnight of every day with a start is a moment too: trips carried over may be the most.
    moments = real.selectExpr(
        "service", """stack(3, pickup_ts, 1, 1, dropoff_ts, -1, 0,
            cast(cast(pickup_ts as date) as timestamp_ntz), 0, 0) as (at, change, start)"""
    ).groupBy("service", "at").agg(F.sum("change").alias("change"), F.sum("start").alias("starts"))
    moments = moments.withColumn("pickup_date", F.col("at").cast("date"))
    earlier = Window.partitionBy("service").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("service", "pickup_date").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")).select(
        "service", "pickup_date", "starts", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("service", "pickup_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.select("service", "pickup_date", "at", F.sum("change").over(so_far).alias("under_way"))
    peaks = running.groupBy("service", "pickup_date").agg(
        F.max("under_way").alias("most"), F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_at"))
    return peaks.join(days.where("starts > 0"), ["service", "pickup_date"]).select(
        "service", "pickup_date", (F.col("most") + F.col("carried")).alias("peak"), "peak_at")
