"""Schemas of the service feeds and specifications of the published tables.

Two services deliver monthly trip files: ``yellow`` and ``green``. Their field
lists differ in the prefix of the two time fields, in column order, in the type
of ``payment_type`` and in a few service-only fields. Every field is nullable.
Trip times are wall-clock values without a zone, so they are declared as
``timestamp_ntz``: a zoned type would shift hours inside daylight-saving gaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

YELLOW = "yellow"
GREEN = "green"

# The services known to the lake, in the order used for defaults and reports.
SERVICES: tuple[str, ...] = (YELLOW, GREEN)

_L, _D, _S, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()

# Declared fields of the yellow feed, in feed order.
YELLOW_FEED = T.StructType([
    T.StructField("VendorID", _L),
    T.StructField("tpep_pickup_datetime", _TS),
    T.StructField("tpep_dropoff_datetime", _TS),
    T.StructField("passenger_count", _D),
    T.StructField("trip_distance", _D),
    T.StructField("RatecodeID", _D),
    T.StructField("store_and_fwd_flag", _S),
    T.StructField("PULocationID", _L),
    T.StructField("DOLocationID", _L),
    T.StructField("payment_type", _L),
    T.StructField("fare_amount", _D),
    T.StructField("extra", _D),
    T.StructField("mta_tax", _D),
    T.StructField("tip_amount", _D),
    T.StructField("tolls_amount", _D),
    T.StructField("improvement_surcharge", _D),
    T.StructField("total_amount", _D),
    T.StructField("congestion_surcharge", _D),
    T.StructField("Airport_fee", _D),
])

# Declared fields of the green feed, in feed order.
GREEN_FEED = T.StructType([
    T.StructField("VendorID", _L),
    T.StructField("lpep_pickup_datetime", _TS),
    T.StructField("lpep_dropoff_datetime", _TS),
    T.StructField("store_and_fwd_flag", _S),
    T.StructField("RatecodeID", _D),
    T.StructField("PULocationID", _L),
    T.StructField("DOLocationID", _L),
    T.StructField("passenger_count", _D),
    T.StructField("trip_distance", _D),
    T.StructField("fare_amount", _D),
    T.StructField("extra", _D),
    T.StructField("mta_tax", _D),
    T.StructField("tip_amount", _D),
    T.StructField("tolls_amount", _D),
    T.StructField("ehail_fee", _D),
    T.StructField("improvement_surcharge", _D),
    T.StructField("total_amount", _D),
    T.StructField("payment_type", _D),
    T.StructField("trip_type", _D),
    T.StructField("congestion_surcharge", _D),
])

FEED_SCHEMAS: dict[str, T.StructType] = {YELLOW: YELLOW_FEED, GREEN: GREEN_FEED}

# Time fields of the two feed variants; the first one present in a frame is used.
PICKUP_CANDIDATES = ("tpep_pickup_datetime", "lpep_pickup_datetime")
DROPOFF_CANDIDATES = ("tpep_dropoff_datetime", "lpep_dropoff_datetime")

# Lineage columns stamped on every landed row.
SERVICE_COL = "service"
MONTH_COL = "source_month"


def feed_schema(service: str) -> T.StructType:
    """Declared schema of one service's feed; raises on an unknown service."""
    try:
        return FEED_SCHEMAS[service]
    except KeyError:
        raise ValueError(f"unknown service {service!r}; known: {', '.join(SERVICES)}") from None


def raw_schema(service: str) -> T.StructType:
    """Schema of the raw layer of a service: the feed plus the two lineage columns."""
    return T.StructType(
        list(feed_schema(service).fields)
        + [T.StructField(SERVICE_COL, _S), T.StructField(MONTH_COL, T.DateType())]
    )


@dataclass(frozen=True)
class ColumnSpec:
    """A published column: name, SQL type and built-in comment."""

    name: str
    ddl_type: str
    comment: str = ""


@dataclass(frozen=True)
class TableSpec:
    """A published table: its layer, name, columns, partition keys and default text.

    ``key`` (``layer.name``) is how documentation rows refer to the table.
    """

    layer: str
    name: str
    columns: tuple[ColumnSpec, ...]
    partition_by: tuple[str, ...] = ()
    comment: str = ""

    @property
    def key(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def default_comments(self) -> dict[str | None, str | None]:
        out: dict[str | None, str | None] = {None: self.comment}
        out.update({c.name: c.comment for c in self.columns})
        return out


REFINED_TRIPS = TableSpec(
    layer="refined",
    name="trips",
    columns=(
        ColumnSpec("vendor_id", "BIGINT", "Code of the technology provider that sent the record."),
        ColumnSpec("passenger_count", "DOUBLE", "Number of passengers in the vehicle."),
        ColumnSpec("total_amount", "DOUBLE", "Total charged to riders; cash tips are not included."),
        ColumnSpec("pickup_ts", "TIMESTAMP_NTZ", "Wall-clock date and time when the meter was engaged."),
        ColumnSpec("dropoff_ts", "TIMESTAMP_NTZ", "Wall-clock date and time when the meter was disengaged."),
        ColumnSpec("pickup_hour", "INT", "Hour (0-23) when the meter was engaged."),
        ColumnSpec("pickup_minute", "INT", "Minute (0-59) when the meter was engaged."),
        ColumnSpec("dropoff_hour", "INT", "Hour (0-23) when the meter was disengaged."),
        ColumnSpec("dropoff_minute", "INT", "Minute (0-59) when the meter was disengaged."),
        ColumnSpec("service", "STRING", "Service of the source file: yellow or green."),
        ColumnSpec("source_month", "DATE", "First day of the month of the source file, not of the trip."),
    ),
    partition_by=("service", "source_month"),
    comment="Harmonised and quality-filtered trips of all services, partitioned by service and file month.",
)

MONTHLY_AMOUNT = TableSpec(
    layer="trusted",
    name="monthly_amount",
    columns=(
        ColumnSpec("trip_month", "DATE", "First day of the month in which the trip started."),
        ColumnSpec("service", "STRING", "Service of the trip."),
        ColumnSpec("avg_amount", "DOUBLE", "Mean total amount per trip, rounded half up to cents."),
    ),
    comment="Mean trip total per pickup month and service.",
)

HOURLY_PASSENGERS = TableSpec(
    layer="trusted",
    name="hourly_passengers",
    columns=(
        ColumnSpec("pickup_hour", "INT", "Hour of the day of the pickup, 0 to 23."),
        ColumnSpec("avg_passengers", "DOUBLE", "Mean passengers per trip, rounded half up to two places."),
    ),
    comment="Mean passengers per trip by pickup hour, all services and dates pooled.",
)

TRIP_SUMS = TableSpec(
    layer="trusted",
    name="trip_sums",
    columns=(
        ColumnSpec("trip_month", "DATE", "First day of the month in which the trip started."),
        ColumnSpec("pickup_hour", "INT", "Hour of the day of the pickup, 0 to 23."),
        ColumnSpec("trip_count", "BIGINT", "Number of trips."),
        ColumnSpec("passenger_sum", "DOUBLE", "Passengers of all trips together."),
        ColumnSpec("amount_sum", "DOUBLE", "Total amount of all trips together."),
        *(ColumnSpec(f"{of}__{part}", kind, f"Part of the exact sum of {of}, from which means are computed.")
          for of in ("passengers", "amount")
          for part, kind in (("high", "BIGINT"), ("low", "BIGINT"), ("residual", "DOUBLE"), ("n", "BIGINT"))),
        ColumnSpec("service", "STRING", "Service of the source file."),
        ColumnSpec("source_month", "DATE", "First day of the month of the source file."),
    ),
    partition_by=("service", "source_month"),
    comment="Sums of every refined partition, from which the indicators are brought up to date.",
)

LANDING_HISTORY = TableSpec(
    layer="trusted",
    name="landing_history",
    columns=(
        ColumnSpec("service", "STRING", "Service that was landed."),
        ColumnSpec("source_month", "DATE", "First day of the month that was landed."),
        ColumnSpec("landing_no", "INT", "Number of this landing of the service-month, from 1."),
        ColumnSpec("request_id", "BIGINT", "Landing request, if one asked for it."),
        ColumnSpec("landed_at", "TIMESTAMP", "When the landing ran."),
        ColumnSpec("status", "STRING", "landed, or missing if the delivery had no rows."),
        ColumnSpec("rows", "BIGINT", "Rows landed."),
        ColumnSpec("run", "BIGINT", "Landing job that added the entry."),
    ),
    partition_by=("run",),
    comment="Every landing of every service-month, in order; entries are only ever added.",
)

PUBLISHED_TABLES: tuple[TableSpec, ...] = (REFINED_TRIPS, MONTHLY_AMOUNT, HOURLY_PASSENGERS)

REFINED_COLUMNS: list[str] = REFINED_TRIPS.column_names


_DDL_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(), "STRING": T.StringType(),
    "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(), "TIMESTAMP": T.TimestampType(),
}


def table_schema(spec: TableSpec) -> T.StructType:
    """Spark schema of a published table, in declared column order."""
    return T.StructType([T.StructField(c.name, _DDL_TYPES[c.ddl_type]) for c in spec.columns])
