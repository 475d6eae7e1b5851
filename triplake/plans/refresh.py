"""Bring the lake up to date after some months changed, reading only those months again.

Every refined partition records the raw write that it was made from, and every partition of stored
sums the refined write. A partition is stale when the layer below holds another write by now, so a
refresh that stopped midway is finished by the next one, and one with nothing to do writes nothing.
Both indicators come from the stored sums, which hold a few hundred rows per month of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.aggregates import Mean, Sum, merge_sums
from ..functions.columns import month_start
from ..layout import LakeLayout
from ..operators.refine import refine, union_services
from ..schemas import HOURLY_PASSENGERS, MONTHLY_AMOUNT, REFINED_TRIPS, SERVICES, TRIP_SUMS, TableSpec, raw_schema, table_schema
from ..sinks.tables import publish, register_table, remove_partitions
from ..sinks.versions import VersionedFolder, partition_name
from ..sources.raw import month_partition
from .jobs import Documentation, raw_writes, table_comments


def _folder(spark: SparkSession, layout: LakeLayout, spec: TableSpec) -> VersionedFolder:
    return VersionedFolder(spark, layout.table_path(spec))


def refine_changed(spark: SparkSession, layout: LakeLayout, docs: DataFrame | Documentation | None = None) -> list[str]:
    """Refine the months whose raw rows changed since they were refined; returns the partitions replaced.

    A month that no longer has a valid row loses its old ones.
    """
    refined = _folder(spark, layout, REFINED_TRIPS).parts()
    stale = {name: write for name, write in raw_writes(spark, layout).items() if name not in refined or refined[name].origin != write}
    if not stale:
        register_table(spark, layout, REFINED_TRIPS)
        return []
    batches = [spark.createDataFrame([], table_schema(REFINED_TRIPS))]
    for service in SERVICES:
        months = [name.partition("/")[2] for name in stale if name.startswith(partition_name(service=service) + "/")]
        raw = VersionedFolder(spark, layout.raw_path(service)).read(raw_schema(service), partitions=months)
        if raw is not None:
            batches.append(refine(raw, service))
    publish(spark, union_services(batches), layout, REFINED_TRIPS, table_comments(docs, REFINED_TRIPS), stale, stale)
    return sorted(stale)


def trip_sums(refined: DataFrame) -> DataFrame:
    """Sums of refined trips per partition, pickup month and pickup hour, with the parts that keep them exact."""
    passengers, amount = Mean("passenger_count"), Mean("total_amount")
    grouped = refined.groupBy("service", "source_month", month_start(F.col("pickup_ts")).alias("trip_month"), "pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count"), *passengers.parts("passengers"), *amount.parts("amount")
    )
    return grouped.withColumns({
        "passenger_sum": Sum("passenger_count").finish("passengers"), "amount_sum": Sum("total_amount").finish("amount")
    }).select(*TRIP_SUMS.column_names)


def refresh_sums(spark: SparkSession, layout: LakeLayout) -> list[str]:
    """Recompute the stored sums of refined partitions that changed; returns their names."""
    refined = _folder(spark, layout, REFINED_TRIPS)
    stored = _folder(spark, layout, TRIP_SUMS).parts()
    now = {name: part.write_id or "empty" for name, part in refined.parts().items()}
    stale = {name: write for name, write in now.items() if name not in stored or stored[name].origin != write}
    gone = stored.keys() - now.keys()
    if gone:
        remove_partitions(spark, layout, TRIP_SUMS, gone)
    if stale:
        rows = refined.read(table_schema(REFINED_TRIPS), partitions=stale)
        sums = spark.createDataFrame([], table_schema(TRIP_SUMS)) if rows is None else trip_sums(rows)
        publish(spark, sums, layout, TRIP_SUMS, origins=stale, emptied=stale)
    return sorted(gone | stale.keys())


def refresh_indicators(
    spark: SparkSession, layout: LakeLayout, docs: DataFrame | Documentation | None = None
) -> tuple[str, str]:
    """Bring both published indicators in line with the refined table; equal to publishing them anew."""
    if isinstance(docs, DataFrame):
        docs = Documentation(docs)
    refresh_sums(spark, layout)
    sums = spark.table(register_table(spark, layout, TRIP_SUMS))
    origin = {"": str(_folder(spark, layout, TRIP_SUMS).latest())}
    results = {
        MONTHLY_AMOUNT: (["trip_month", "service"], "amount", "avg_amount"),
        HOURLY_PASSENGERS: (["pickup_hour"], "passengers", "avg_passengers"),
    }
    tables = []
    for spec, (keys, stored, name) in results.items():
        held = _folder(spark, layout, spec).parts().get("")
        if held is None or held.origin != origin[""]:
            result = merge_sums(sums, keys, **{stored: Mean(stored)}).withColumnRenamed(stored, name)
            publish(spark, result, layout, spec, table_comments(docs, spec), origin)
        tables.append(register_table(spark, layout, spec))
    return tuple(tables)


def refresh(spark: SparkSession, layout: LakeLayout, docs: DataFrame | Documentation | None = None) -> tuple[str, str]:
    """Carry landed changes through the refined table and both indicators; returns the indicator tables."""
    if isinstance(docs, DataFrame):
        docs = Documentation(docs)
    refine_changed(spark, layout, docs)
    return refresh_indicators(spark, layout, docs)


def withdraw_month(
    spark: SparkSession, layout: LakeLayout, service: str, month: dt.date, docs: DataFrame | Documentation | None = None
) -> bool:
    """Take a wrongly delivered month out of every layer and bring the indicators up to date.

    Trips of that calendar month that came in other months' files stay. Returns False, and changes
    nothing, when the month is in no layer. Landing it again and refining brings it back.
    """
    name = month_partition(month.replace(day=1))
    landed = VersionedFolder(spark, layout.raw_path(service)).remove([name])
    refined = remove_partitions(spark, layout, REFINED_TRIPS, [f"{partition_name(service=service)}/{name}"])
    if landed or refined:
        refresh_indicators(spark, layout, docs)
    return landed or refined
