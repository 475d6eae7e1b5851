"""The layer jobs: land raw files, build the refined table, publish the indicators.

Each job is idempotent: landing replaces service-months, refining replaces the
refined partitions present in its batch, publishing replaces the trusted tables
whole. A run that stopped at any point is therefore finished by running it
again with the same parameters; nothing needs cleaning by hand and no row is
landed or refined twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.aggregates import Sum, summarize
from ..layout import LakeLayout
from ..operators import indicators
from ..operators.refine import refine, union_services
from ..schemas import (
    HOURLY_PASSENGERS, MONTH_COL, MONTHLY_AMOUNT, PUBLISHED_TABLES, REFINED_TRIPS, SERVICES, TableSpec, raw_schema, table_schema,
)
from ..sinks.tables import publish, register_table
from ..sinks.versions import Part, VersionedFolder, partition_name
from ..sources import raw as raw_layer
from ..sources.docs import comments_by_table, resolve_comments
from ..sources.feeds import choose_services, read_monthly_files
from ..sources.raw import write_raw
from ..sources.requests import single_request, source_manifest, validate_requests


class Documentation:
    """Documentation rows resolved once, on first use, for all published tables."""

    def __init__(self, docs: DataFrame):
        self.docs = docs
        self._resolved: dict | None = None

    def for_table(self, spec: TableSpec) -> dict:
        if self._resolved is None:
            self._resolved = comments_by_table(resolve_comments(self.docs))
        return self._resolved.get(spec.key, {None: ""})


def table_comments(docs: DataFrame | Documentation | None, spec: TableSpec) -> dict | None:
    """Comments for one published table from documentation rows; None keeps the built-in text."""
    if docs is None:
        return None
    if isinstance(docs, Documentation):
        return docs.for_table(spec)
    resolved = comments_by_table(resolve_comments(docs, [spec]))
    return resolved.get(spec.key, {None: ""})


def request_months(
    spark: SparkSession, date_start: str, date_end: str, services: Iterable[str] | None = None
) -> DataFrame:
    """The manifest ``(service, source_month)`` of one landing request given as job parameters.

    Raises when the request is invalid (bad date, start after end, unknown service).
    """
    request = validate_requests(single_request(spark, date_start, date_end, choose_services(services)))
    reason = request.select("reason").first().reason
    if reason is not None:
        raise ValueError(f"invalid landing request {date_start!r} to {date_end!r} for {services}: {reason}")
    return source_manifest(request).select("service", MONTH_COL)


def land(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    manifest: DataFrame,
    layout: LakeLayout,
) -> DataFrame:
    """Land every (service, month) of ``manifest`` from the service feeds into the raw layer.

    Each service is one distributed write that replaces exactly its manifest
    months that have rows; months without rows are left alone and reported as
    ``missing``. Returns ``(service, source_month, status, rows)``. The manifest
    of one run is bounded by its month range, so it is brought to the driver to
    become a pushed-down ``IN`` filter on the feed scan.
    """
    entries = manifest.select("service", MONTH_COL).distinct().collect()
    by_service: dict[str, list[dt.date]] = {}
    for row in entries:
        if row.service not in SERVICES:
            raise ValueError(f"unknown service {row.service!r}")
        by_service.setdefault(row.service, []).append(row.source_month)
    counts = []
    for service, months in by_service.items():
        if service not in feeds:
            raise ValueError(f"no feed for service {service!r}")
        counts.append(raw_layer.land_months(feeds[service], service, months, layout.raw_path(service)))
    return _report_status(spark, manifest, counts, layout)


def land_files(
    spark: SparkSession,
    template: str,
    manifest: DataFrame,
    layout: LakeLayout,
) -> DataFrame:
    """Land the monthly files named by ``template`` for every (service, month) of ``manifest``.

    ``template`` has ``{service}`` and ``{month}`` (``yyyy-MM``) slots, one file per
    service-month. Each file is bound to its service schema on its own; the
    files of one service are then written in one job, replacing their months.
    A month without a file is reported as ``missing``; a file that cannot be read
    or bound raises.
    """
    entries = manifest.select("service", MONTH_COL).distinct().collect()
    by_service: dict[str, list[dt.date]] = {}
    for row in entries:
        by_service.setdefault(row.service, []).append(row.source_month)
    counts = []
    for service in choose_services(by_service):
        months = sorted(by_service[service])
        found, _ = read_monthly_files(spark, template, service, months)
        if found is None:
            continue
        written = write_raw(found.select(*raw_schema(service).fieldNames()), layout.raw_path(service))
        counts.append(raw_layer.written_counts(spark, service, written))
    return _report_status(spark, manifest, counts, layout)


def _report_status(spark: SparkSession, manifest: DataFrame, counts: list[DataFrame], layout: LakeLayout) -> DataFrame:
    if counts:
        all_counts = union_services(counts)
    else:
        all_counts = spark.createDataFrame([], "service string, source_month date, rows bigint")
    keep = [c for c in manifest.columns if c not in ("service", MONTH_COL)]
    status = raw_layer.landing_status(manifest, all_counts)
    request_id = F.col("request_id") if "request_id" in keep else F.lit(None).cast("bigint")
    path = layout.report_path("landing_status")
    written = append_report(status.select(request_id.alias("request_id"), "service", MONTH_COL, "status", "rows"), path)
    # The status is read back from the report rather than recomputed from the feeds.
    return spark.read.parquet(written).select(*keep, "service", MONTH_COL, "status", "rows")


def append_report(report: DataFrame, path: str) -> str:
    """Add rows to an audit report, stamped with the time, in a folder of their own run; returns that folder."""
    folder = f"{path}/run_id={uuid.uuid4().hex}"
    report.withColumn("reported_at", F.current_timestamp()).write.parquet(folder)
    return folder


def land_requests(
    spark: SparkSession,
    requests: DataFrame,
    feeds: Mapping[str, DataFrame],
    layout: LakeLayout,
) -> DataFrame:
    """Land every month asked for by a valid landing request; report the rest.

    Invalid requests are appended to the ``rejected_requests`` report with their
    reason and skipped. The distinct (service, month) pairs of all valid requests
    are landed once: landing is idempotent, so this leaves the raw layer as
    running the requests one by one in submission order would. Returns the
    status of every (request, service, month), also appended to the
    ``landing_status`` report.
    """
    checked = validate_requests(requests)
    append_report(
        checked.where(F.col("reason").isNotNull()).select("request_id", "submitted_at", "reason"),
        layout.report_path("rejected_requests"),
    )
    return land(spark, feeds, source_manifest(requests), layout)


def land_range(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    layout: LakeLayout,
    date_start: str,
    date_end: str,
    services: Iterable[str] | None = None,
) -> DataFrame:
    """Land a month range for some services (all by default) and report each month's status."""
    return land(spark, feeds, request_months(spark, date_start, date_end, services), layout)


def land_file(
    feed: DataFrame, service: str, layout: LakeLayout, source_month: dt.date | None = None
) -> dict[dt.date, Part]:
    """Land one delivered file (for example a corrected month), replacing its month only; returns what was written.

    The file is bound to the service schema by column name; its month comes from
    ``source_month`` or from the rows' own ``source_month``.
    """
    return raw_layer.write_raw(raw_layer.prepare_raw(feed, service, source_month), layout.raw_path(service))


def refined_batch(
    spark: SparkSession,
    layout: LakeLayout,
    services: Iterable[str] = SERVICES,
    months: Iterable[dt.date] | None = None,
    sources: Mapping[str, DataFrame] | None = None,
    extra_columns: Iterable[str] = (),
) -> DataFrame:
    """Refined rows of the chosen services, read from the raw layer or from ``sources``.

    With ``months`` only those file months are read (a partition filter on the
    raw layer), which is how a re-landed month is reprocessed alone. A service
    with nothing landed yet contributes no rows; with no rows at all the batch
    is empty, which leaves every partition as it was.
    """
    frames = []
    for service in services:
        if sources is not None:
            raw = sources[service]
            if months is not None:
                raw = raw.where(F.col(MONTH_COL).isin(sorted(set(months))))
        else:
            raw = raw_layer.read_landed(spark, layout.raw_path(service), service, months)
            if raw is None:
                continue
        frames.append(refine(raw, service, extra_columns))
    if not frames:
        return spark.createDataFrame([], table_schema(REFINED_TRIPS))
    return union_services(frames)


def refine_job(
    spark: SparkSession,
    layout: LakeLayout,
    services: Iterable[str] | None = None,
    months: Iterable[dt.date] | None = None,
    sources: Mapping[str, DataFrame] | None = None,
    docs: DataFrame | Documentation | None = None,
    extra_columns: Iterable[str] = (),
) -> str:
    """Build the refined table for some services (all by default) in one write.

    Every landed month of each service is reread unless ``months`` narrows it.
    Only partitions present in the batch are replaced: other services and months
    keep their rows, and a partition whose batch has no valid rows keeps its old
    rows. Returns the table name.
    """
    services = choose_services(services)
    batch = refined_batch(spark, layout, services, months, sources, extra_columns)
    origins = {} if sources is not None else raw_writes(spark, layout, services)
    return publish(spark, batch, layout, REFINED_TRIPS, table_comments(docs, REFINED_TRIPS), origins)


def raw_writes(spark: SparkSession, layout: LakeLayout, services: Iterable[str] = SERVICES) -> dict[str, str]:
    """Refined partitions that the raw layer has months for, with the write that landed each."""
    return {
        f"{partition_name(service=service)}/{name}": part.write_id or "empty"
        for service in services
        for name, part in VersionedFolder(spark, layout.raw_path(service)).parts().items()
    }


def restore_tables(spark: SparkSession, layout: LakeLayout, docs: DataFrame | Documentation | None = None) -> list[str]:
    """Make all published tables known again from their files, with their comments; known tables stay as they are."""
    if isinstance(docs, DataFrame):
        docs = Documentation(docs)
    return [register_table(spark, layout, spec, table_comments(docs, spec)) for spec in PUBLISHED_TABLES]


def landed_amounts(spark: SparkSession, layout: LakeLayout, status: DataFrame) -> DataFrame:
    """A landing's status with the total collected per service-month of the raw layer, NULL where there is none."""
    raw = (raw_layer.read_landed(spark, layout.raw_path(service), service) for service in SERVICES)
    amounts = [summarize(r, ["service", MONTH_COL], amount_sum=Sum("total_amount")) for r in raw if r is not None]
    if not amounts:
        return status.withColumn("amount_sum", F.lit(None).cast("double"))
    return status.join(union_services(amounts), ["service", MONTH_COL], "left")


def read_refined(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """The refined trips table of a lake, registered from its files where the catalog does not know it."""
    return spark.table(register_table(spark, layout, REFINED_TRIPS))


def publish_monthly_amount(
    spark: SparkSession, layout: LakeLayout, docs: DataFrame | Documentation | None = None
) -> str:
    """Recompute the monthly amount table from the refined table and replace it whole."""
    result = indicators.monthly_amount(read_refined(spark, layout))
    return publish(spark, result, layout, MONTHLY_AMOUNT, table_comments(docs, MONTHLY_AMOUNT))


def publish_hourly_passengers(
    spark: SparkSession, layout: LakeLayout, docs: DataFrame | Documentation | None = None
) -> str:
    """Recompute the hourly passengers table from the refined table and replace it whole."""
    result = indicators.hourly_passengers(read_refined(spark, layout))
    return publish(spark, result, layout, HOURLY_PASSENGERS, table_comments(docs, HOURLY_PASSENGERS))


def publish_job(
    spark: SparkSession, layout: LakeLayout, docs: DataFrame | Documentation | None = None
) -> tuple[str, str]:
    """Publish both trusted indicator tables, fully recomputed."""
    if isinstance(docs, DataFrame):
        docs = Documentation(docs)
    return publish_monthly_amount(spark, layout, docs), publish_hourly_passengers(spark, layout, docs)


@dataclass
class Step:
    """One named, idempotent step of the end-to-end job."""

    name: str
    run: Callable[[], object]


def end_to_end_steps(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    layout: LakeLayout,
    date_start: str,
    date_end: str,
    services: Iterable[str] | None = None,
    docs: DataFrame | None = None,
) -> list[Step]:
    """The scheduled job as ordered steps: land each service, refine, publish each table.

    A scheduler may run them as separate tasks; each is idempotent, so any
    prefix followed by the full list gives the tables of one clean run.
    """
    services = choose_services(services)
    manifest = request_months(spark, date_start, date_end, services)
    if docs is not None:
        docs = Documentation(docs)
    status: dict[str, DataFrame] = {}
    steps = []
    for service in services:
        def land_one(service=service):
            status[service] = land(spark, feeds, manifest.where(F.col("service") == service), layout)
            return status[service]
        steps.append(Step(f"land:{service}", land_one))
    steps.append(Step("refine", lambda: refine_job(spark, layout, services, docs=docs)))
    steps.append(Step("publish:monthly_amount", lambda: publish_monthly_amount(spark, layout, docs)))
    steps.append(Step("publish:hourly_passengers", lambda: publish_hourly_passengers(spark, layout, docs)))
    return steps


def run_end_to_end(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    layout: LakeLayout,
    date_start: str,
    date_end: str,
    services: Iterable[str] | None = None,
    docs: DataFrame | None = None,
) -> DataFrame:
    """Land, refine and publish in order; returns the landing status of every manifest entry."""
    steps = end_to_end_steps(spark, feeds, layout, date_start, date_end, services, docs)
    results = [(step.name, step.run()) for step in steps]
    return union_services(result for name, result in results if name.startswith("land:"))
