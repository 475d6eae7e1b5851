"""Landing requests: which services and months an operator asks to land.

A request carries a start and an end bound as text (``DD/MM/YYYY`` or
``YYYY-MM``) and a list of service names. Requests are validated as data, so an
invalid one is reported with its reason instead of failing the whole run, and
valid ones expand into a manifest of (service, month) entries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_month_bound
from ..schemas import SERVICES

REQUEST_COLUMNS = (
    "request_id bigint, submitted_at timestamp, date_start string, date_end string, services array<string>"
)

# Rejection reasons, in the order the rules are checked.
BAD_DATE = "bad_date"
REVERSED_RANGE = "reversed_range"
UNKNOWN_SERVICE = "unknown_service"


def _known_services() -> "F.Column":
    return F.array(*[F.lit(s) for s in SERVICES])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add parsed bounds, the normalised service list and the rejection reason.

    Columns added: ``start_month``, ``end_month`` (first days, NULL when bad),
    ``chosen_services`` (trimmed, lower-cased, NULLs dropped, each name once;
    both services when the list is NULL, empty or only NULLs) and ``reason``
    (NULL for a valid request, else the first rule broken).
    """
    names = F.filter(F.col("services"), lambda x: x.isNotNull())
    normalised = F.array_distinct(F.transform(names, lambda x: F.lower(F.trim(x))))
    chosen = F.when(F.coalesce(F.size(normalised), F.lit(0)) > 0, normalised).otherwise(_known_services())
    df = requests.withColumns({
        "start_month": parse_month_bound(F.col("date_start")),
        "end_month": parse_month_bound(F.col("date_end")),
        "chosen_services": chosen,
    })
    unknown = F.exists(F.col("chosen_services"), lambda s: ~F.array_contains(_known_services(), s))
    reason = (
        F.when(F.col("start_month").isNull() | F.col("end_month").isNull(), F.lit(BAD_DATE))
        .when(F.col("start_month") > F.col("end_month"), F.lit(REVERSED_RANGE))
        .when(unknown, F.lit(UNKNOWN_SERVICE))
    )
    return df.withColumn("reason", reason)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot run, with the first rule each breaks: ``(request_id, reason)``."""
    return validate_requests(requests).where(F.col("reason").isNotNull()).select("request_id", "reason")


def source_manifest(requests: DataFrame) -> DataFrame:
    """Every (request, service, month) a valid request asks for.

    Months run from the start month to the end month inclusive, crossing year
    ends freely. Months without a source file are listed too: whether a file
    exists is the landing's concern.
    """
    valid = validate_requests(requests).where(F.col("reason").isNull())
    return valid.select(
        "request_id",
        F.explode("chosen_services").alias("service"),
        F.explode(F.sequence("start_month", "end_month", F.expr("INTERVAL 1 MONTH"))).alias("source_month"),
    )


def single_request(
    spark: SparkSession,
    date_start: str,
    date_end: str,
    services: Iterable[str] | None = None,
    request_id: int = 0,
) -> DataFrame:
    """A one-row request frame from job parameters, validated like any other request."""
    row = (request_id, dt.datetime(1970, 1, 1), date_start, date_end, None if services is None else list(services))
    return spark.createDataFrame([row], REQUEST_COLUMNS)
