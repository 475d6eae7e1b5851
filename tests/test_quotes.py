"""Quotes against a plain version, odd inputs, and their error on the newest month."""

from __future__ import annotations

import math
from statistics import median

from pyspark.sql import functions as F

from triplake.operators.quotes import LEAST_TRIPS, fare_card, quote_trips
from triplake.plans import queries as q

SHAPE = "service string, trip_distance double, total_amount double"


def test_quotes_follow_distance_and_never_miss(spark):
    # Trips made up for the test.
    past = [("yellow", 1.0, 9.0 + k) for k in range(LEAST_TRIPS)] + [("yellow", 8.0, 40.0)] * LEAST_TRIPS + [("yellow", 30.0, 500.0), ("yellow", 1.0, math.inf)]
    card = fare_card(spark.createDataFrame(past, SHAPE))
    odd = [("yellow", d, 1.0) for d in (1.0, 8.0, 30.0, 1e9, -1.0, math.nan, None)] + [("green", 1.0, None), ("yellow", 1.0, 2.0)]
    quotes = [(r.service, r.trip_distance, r.quote) for r in quote_trips(spark.createDataFrame(odd, SHAPE), card).collect()]
    assert len(quotes) == len(odd) and all(math.isfinite(quote) for *_, quote in quotes)
    by_distance = {d: quote for s, d, quote in quotes if s == "yellow" and d is not None and d > 0}
    assert (by_distance[1.0], by_distance[8.0], by_distance[30.0]) == (11.0, 40.0, 40.0)
    assert {quote for s, d, quote in quotes if d is None or d in (1e9, -1.0)} == {median([p[2] for p in past[:-1]])}


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SHAPE)
    assert {r.quote for r in quote_trips(spark.createDataFrame([("green", 2.0, 5.0)], SHAPE), fare_card(none)).collect()} == {0.0}
    assert quote_trips(none, fare_card(none)).count() == 0


def test_error_on_the_newest_month(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = q.quote_totals(spark, folder).collect()
    feeds = q.refine_services(q.read_feed_tables(spark, folder)).select("service", "total_amount", "source_month")
    assert len(rows) == feeds.where(F.col("source_month") == q.NEWEST_MONTH).count() > 0
    usual = {r.service: r.m for r in feeds.where(F.col("source_month") < q.NEWEST_MONTH).groupBy("service").agg(F.median("total_amount").alias("m")).collect()}
    error = median(abs(r.quote - r.total_amount) for r in rows)
    assert error <= 0.6 * median(abs(usual[r.service] - r.total_amount) for r in rows)
