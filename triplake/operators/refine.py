"""Harmonise the service feeds into one trip shape and apply the quality filter.

Both services become the refined shape: provider, passengers, total, wall-clock
pickup and drop-off, their hour and minute, the service and the file month.
The quality filter keeps a trip when passengers > 0, total > 0 and both times
are present; NULL or NaN fails. Repeated records, NULL providers, stray dates
and drop-offs before pickups are kept on purpose: the refined layer does not
deduplicate or judge plausibility, it only drops rows that cannot be measured.

Everything here is a narrow projection and filter: no shuffle, one pass, and
the filter is stated on the bare feed columns so the Parquet scan can use it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_wall_clock, nan_to_null
from ..schemas import DROPOFF_CANDIDATES, MONTH_COL, PICKUP_CANDIDATES, REFINED_COLUMNS, SERVICE_COL, SERVICES

# Reasons a row fails the quality filter, in the order the rules are checked.
REASON_PASSENGERS = "passengers"
REASON_AMOUNT = "amount"
REASON_PICKUP = "pickup"
REASON_DROPOFF = "dropoff"


def _first_present(columns: list[str], candidates: Iterable[str]) -> str:
    lower = {c.lower(): c for c in columns}
    for name in candidates:
        if name.lower() in lower:
            return lower[name.lower()]
    raise ValueError(f"none of {list(candidates)} in {columns}")


def _service_column(columns: list[str], service: str | None) -> Column:
    if service is not None:
        return F.lit(service)
    if SERVICE_COL in columns:
        return F.col(SERVICE_COL)
    raise ValueError("pass the service or give the frame a service column")


def harmonize(raw: DataFrame, service: str | None = None, extra_columns: Iterable[str] = ()) -> DataFrame:
    """Put one service's rows into the refined shape, without filtering.

    The pickup and drop-off columns are the first present of the ``tpep_`` and
    ``lpep_`` variants. Measures have NaN turned into NULL. ``extra_columns`` are
    carried through after the time parts (for example a zone id or a newly
    delivered fee) so the table can gain them.
    """
    schema = raw.schema
    columns = schema.fieldNames()
    pickup = as_wall_clock(F.col(_first_present(columns, PICKUP_CANDIDATES)))
    dropoff = as_wall_clock(F.col(_first_present(columns, DROPOFF_CANDIDATES)))
    extras = []
    for name in extra_columns:
        col = F.col(name)
        if isinstance(schema[name].dataType, T.DoubleType):
            col = nan_to_null(col)
        extras.append(col.alias(name))
    return raw.select(
        F.col("VendorID").cast("bigint").alias("vendor_id"),
        nan_to_null(F.col("passenger_count").cast("double")).alias("passenger_count"),
        nan_to_null(F.col("total_amount").cast("double")).alias("total_amount"),
        pickup.alias("pickup_ts"),
        dropoff.alias("dropoff_ts"),
        F.hour(pickup).alias("pickup_hour"),
        F.minute(pickup).alias("pickup_minute"),
        F.hour(dropoff).alias("dropoff_hour"),
        F.minute(dropoff).alias("dropoff_minute"),
        *extras,
        _service_column(columns, service).alias(SERVICE_COL),
        F.col(MONTH_COL).cast("date").alias(MONTH_COL),
    )


def _positive(c: Column) -> Column:
    # ``c > 0`` alone is pushed to the scan; the NaN guard is checked after it.
    return (c > 0) & ~F.isnan(c)


def quality_predicate(raw: DataFrame) -> Column:
    """The quality filter on a feed frame's own columns (NULL counts as failing)."""
    columns = raw.columns
    pickup = F.col(_first_present(columns, PICKUP_CANDIDATES))
    dropoff = F.col(_first_present(columns, DROPOFF_CANDIDATES))
    return (
        _positive(F.col("passenger_count"))
        & _positive(F.col("total_amount"))
        & pickup.isNotNull()
        & dropoff.isNotNull()
    )


def refined_passes() -> Column:
    """The quality filter on harmonised columns, as a never-NULL boolean."""
    cond = (
        (F.col("passenger_count") > 0)
        & (F.col("total_amount") > 0)
        & F.col("pickup_ts").isNotNull()
        & F.col("dropoff_ts").isNotNull()
    )
    return F.coalesce(cond, F.lit(False))


def rejection_reason() -> Column:
    """First quality rule a harmonised row breaks, or NULL when it passes."""
    return (
        F.when(~F.coalesce(F.col("passenger_count") > 0, F.lit(False)), F.lit(REASON_PASSENGERS))
        .when(~F.coalesce(F.col("total_amount") > 0, F.lit(False)), F.lit(REASON_AMOUNT))
        .when(F.col("pickup_ts").isNull(), F.lit(REASON_PICKUP))
        .when(F.col("dropoff_ts").isNull(), F.lit(REASON_DROPOFF))
    )


def refine(raw: DataFrame, service: str | None = None, extra_columns: Iterable[str] = ()) -> DataFrame:
    """Quality-filter one service's rows and harmonise them into the refined shape."""
    return harmonize(raw.where(quality_predicate(raw)), service, extra_columns)


def union_services(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of per-service frames by column name; repeated rows stay."""
    frames = list(frames)
    if not frames:
        raise ValueError("no service frames to combine")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def harmonize_services(feeds: Mapping[str, DataFrame], extra_columns: Iterable[str] = ()) -> DataFrame:
    """All rows of all services in the refined shape, before any filter."""
    return union_services(harmonize(feeds[s], s, extra_columns) for s in SERVICES if s in feeds)


def refine_services(feeds: Mapping[str, DataFrame], extra_columns: Iterable[str] = ()) -> DataFrame:
    """The refined trips of all given services: harmonised and quality-filtered."""
    return union_services(refine(feeds[s], s, extra_columns) for s in SERVICES if s in feeds)


def rejected_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Harmonised rows that fail the quality filter, with the first rule they break."""
    harmonized = harmonize_services(feeds)
    return (
        harmonized.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(
            SERVICE_COL, MONTH_COL, "vendor_id", "passenger_count", "total_amount", "pickup_ts", "dropoff_ts", "reason"
        )
    )


__all__ = [
    "REFINED_COLUMNS", "harmonize", "harmonize_services", "quality_predicate", "refine", "refine_services",
    "refined_passes", "rejected_rows", "rejection_reason", "union_services",
]
