"""The raw layer: one versioned Parquet dataset per service, partitioned by file month.

Landing a month replaces exactly that service-month, once all its rows are written: months absent
from the batch stay, a landing that stops midway changes nothing, and a rerun gives the same content.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import MONTH_COL, SERVICE_COL, raw_schema
from ..sinks.unsorted import unsorted_writes
from ..sinks.versions import Part, VersionedFolder, partition_name
from .feeds import enforce_schema, stamp_lineage


def write_raw(df: DataFrame, path: str, origins: Mapping[dt.date, str] | None = None) -> dict[dt.date, Part]:
    """Replace the months present in ``df`` (already bound and stamped) under ``path``, all in one step.

    Rows are brought together by month, so that a month gets a few files whatever order the
    feed is in; adaptive execution splits a large month over several tasks. ``origins`` names the
    deliveries that months come from; one named there is replaced even if it has no rows.
    """
    named = {month_partition(month): origin for month, origin in (origins or {}).items()}
    data = VersionedFolder(df.sparkSession, path)
    with unsorted_writes(df.sparkSession):
        new = data.replace(df.hint("rebalance", MONTH_COL), [MONTH_COL], named, named)
    return {month_of_partition(name): part for name, part in new.items()}


def month_partition(month: dt.date) -> str:
    return partition_name(**{MONTH_COL: month})


def month_of_partition(partition: str) -> dt.date:
    return dt.date.fromisoformat(partition.rpartition("=")[2])


def prepare_raw(feed: DataFrame, service: str, source_month: dt.date | None = None) -> DataFrame:
    """Bind a feed frame to its service schema and stamp its lineage."""
    bound = enforce_schema(feed, service)
    stamped = stamp_lineage(bound, service, source_month)
    return stamped.select(*raw_schema(service).fieldNames())


def read_landed(
    spark: SparkSession, path: str, service: str, months: Iterable[dt.date] | None = None
) -> DataFrame | None:
    """All landed rows of one service, optionally only some file months; None when nothing is landed.

    The schema is given, not inferred, and the month list becomes a partition
    filter, so only the listed month folders are opened.
    """
    df = VersionedFolder(spark, path).read(raw_schema(service))
    if df is not None and months is not None:
        df = df.where(F.col(MONTH_COL).isin(sorted(set(months))))
    return df


def read_raw(spark: SparkSession, path: str, service: str, months: Iterable[dt.date] | None = None) -> DataFrame:
    """Like :func:`read_landed`, but having nothing landed is an error."""
    df = read_landed(spark, path, service, months)
    if df is None:
        raise FileNotFoundError(f"no month of {service} is landed under {path}")
    return df


def land_months(feed: DataFrame, service: str, months: Iterable[dt.date], path: str) -> DataFrame:
    """Land the listed months of one service's feed table and report their row counts.

    Returns ``(service, source_month, rows)`` for the months that had rows, counted from what was written.
    """
    batch = feed.where(F.col(MONTH_COL).isin(sorted(set(months))))
    return written_counts(feed.sparkSession, service, write_raw(prepare_raw(batch, service), path))


def written_counts(spark: SparkSession, service: str, written: Mapping[dt.date, Part]) -> DataFrame:
    """``(service, source_month, rows)`` of the months that a landing wrote."""
    rows = [(service, month, part.rows) for month, part in written.items()]
    return spark.createDataFrame(rows, "service string, source_month date, rows bigint")


def landed_counts(feed: DataFrame, service: str) -> DataFrame:
    """Rows per file month of a feed frame: ``(service, source_month, rows)``."""
    return (
        feed.groupBy(F.col(MONTH_COL).cast("date").alias(MONTH_COL))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(service).alias(SERVICE_COL), MONTH_COL, "rows")
    )


def landing_status(manifest: DataFrame, counts: DataFrame) -> DataFrame:
    """Status of each manifest entry: ``landed`` with its row count, or ``missing`` with 0.

    ``manifest`` has ``service`` and ``source_month``; other columns are kept.
    """
    joined = manifest.join(counts, [SERVICE_COL, MONTH_COL], "left")
    return joined.withColumns({
        "status": F.when(F.coalesce(F.col("rows"), F.lit(0)) > 0, F.lit("landed")).otherwise(F.lit("missing")),
        "rows": F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"),
    })


def raw_content(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Rows per (service, source_month) actually stored in the raw layer.

    A service with nothing landed yet contributes no row.
    """
    parts = []
    for service, path in paths.items():
        raw = read_landed(spark, path, service)
        if raw is None:
            continue
        parts.append(
            raw.groupBy(MONTH_COL).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(service).alias(SERVICE_COL), MONTH_COL, "rows")
        )
    if not parts:
        return spark.createDataFrame([], "service string, source_month date, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
