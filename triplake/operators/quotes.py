"""Quotes for trips before they start, from what comparable past trips cost."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import SERVICE_COL, SERVICES

#: Distances from here on are taken for errors, as are negative ones.
MOST_DISTANCE = 1000
#: Distance classes per factor e; a class is thus about an eighth wide.
CLASS_STEPS = 8
#: A class with fewer past trips is quoted like the next shorter one.
LEAST_TRIPS = 5
UNKNOWN = -1


def distance_class(distance: Column) -> Column:
    """Number of a distance's class; missing and absurd distances have one of their own."""
    known = (distance >= 0) & (distance < MOST_DISTANCE)
    return F.when(known, F.floor(CLASS_STEPS * F.log1p(distance)).cast("int")).otherwise(UNKNOWN)


def fare_card(past: DataFrame, services: Iterable[str] = SERVICES) -> DataFrame:
    """Median trip total per service and distance class: (service, distance_class, quote).

    ``past`` has service, trip_distance and total_amount. Every service has every class: one with few
    past trips takes the quote of the next shorter class, or else the median of its service, of all
    services, or 0. The card has under a hundred rows per service, whatever the number of trips.
    """
    finite = past.where(F.abs("total_amount") < float("inf")).withColumn("class", distance_class(F.col("trip_distance")))
    medians = finite.rollup(SERVICE_COL, "class").agg(F.count(F.lit(1)).alias("trips"), F.percentile_approx("total_amount", 0.5).alias("median"))
    learned = {(r[SERVICE_COL], r["class"]): r for r in medians.collect()}
    overall = learned[None, None].median if learned else 0.0
    card = []
    for service in services:
        usual = quote = learned[service, None].median if (service, None) in learned else overall
        for k in range(UNKNOWN, int(CLASS_STEPS * math.log1p(MOST_DISTANCE)) + 1):
            found = learned.get((service, k))
            quote = found.median if found and found.trips >= LEAST_TRIPS else quote
            card.append((service, k, quote))
            quote = usual if k == UNKNOWN else quote
    return past.sparkSession.createDataFrame(card, f"{SERVICE_COL} string, distance_class int, quote double")


def quote_trips(trips: DataFrame, card: DataFrame) -> DataFrame:
    """``trips`` with a ``quote`` from the fare card, by service and distance alone."""
    classed = trips.withColumn("distance_class", distance_class(F.col("trip_distance")))
    return classed.join(F.broadcast(card), [SERVICE_COL, "distance_class"]).select(*trips.columns, "quote")
