"""Structured Streaming versions of landing, refining and the indicators.

Monthly files arrive in an inbox folder, one folder tree per service. Every
job records its progress in a checkpoint folder, so a stopped job restarts
where it left off and no file is processed twice or lost:

* landing lists arriving files without reading their content and lands each
  one with the batch landing (bind by name, NaN to NULL, replace its months),
  so drifted files land like any other and a rerun batch rewrites the same months;
* refining appends refined rows to a partitioned Parquet dataset through the
  file sink, whose commit log makes every batch visible exactly once;
* indicators keep per-group running sums and counts in the state store (a few
  hundred groups, never the rows) and rewrite the small result after each batch.

No watermark is set: late and stray pickups still count for their own month,
however late they arrive, because the state kept per group is tiny.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..layout import LakeLayout
from ..operators import audits, indicators
from ..operators.refine import refine_services
from ..schemas import MONTH_COL, REFINED_TRIPS, SERVICE_COL, feed_schema, table_schema
from ..sources.deliveries import land_deliveries, record_arrivals
from ..sources.raw import prepare_raw, write_raw


# Columns of the binaryFile source; only path and time are selected, so content is never read.
_FILE_LISTING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def feed_file_schema(service: str) -> T.StructType:
    """Schema of a feed file in an inbox: the declared fields plus ``source_month``."""
    return T.StructType(list(feed_schema(service).fields) + [T.StructField(MONTH_COL, T.DateType())])


def read_feed_stream(
    spark: SparkSession,
    inbox: str,
    service: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of the feed files arriving under ``inbox`` (searched recursively), as a stream.

    The inbox folder must exist when the stream starts; it may be empty.
    """
    reader = spark.readStream.schema(feed_file_schema(service)).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(inbox)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


# Landing ---------------------------------------------------------------------------------


# A month in a file path, written after an underscore as in yellow_tripdata_2023-01.parquet; the last
# match wins. The underscore keeps the hex groups of Spark's part-file names from matching.
MONTH_IN_PATH = r"_(\d{4})-(0[1-9]|1[0-2])(?![0-9])"


def month_of_path(path: str, pattern: str = MONTH_IN_PATH) -> dt.date | None:
    """First day of the month named in a file path, or None."""
    found = re.findall(pattern, path)
    if not found:
        return None
    year, month = found[-1]
    return dt.date(int(year), int(month), 1)


# A part file of a Spark write: the parts of one write share the id.
_PART_FILE = re.compile(r"^(?P<folder>.*)/part-\d+-(?P<write>[0-9a-f-]{36})[^/]*$")


def deliveries(paths: Iterable[str]) -> list[tuple[str, str | None]]:
    """Deliveries that arrived, as (folder, write id) of several parts or (file, None), by their latest file."""
    latest: dict[tuple[str, str | None], int] = {}
    for rank, path in enumerate(paths):
        part = _PART_FILE.match(path)
        latest[(part["folder"], part["write"]) if part else (path, None)] = rank
    return sorted(latest, key=latest.__getitem__)


def _delivered(spark: SparkSession, delivery: tuple[str, str | None], service: str, pattern: str) -> DataFrame:
    """All parts of a delivery that are there, those of earlier batches included."""
    path, write = delivery
    df = (spark.read.option("pathGlobFilter", f"part-*{write}*") if write else spark.read).parquet(path)
    if MONTH_COL.lower() in (c.lower() for c in df.columns):
        return prepare_raw(df, service)
    month = month_of_path(path, pattern)
    if month is None:
        raise ValueError(f"{path} has no {MONTH_COL} column and no month in its name")
    return prepare_raw(df, service, month)


def land_arrived_files(
    spark: SparkSession, paths: Iterable[str], service: str, raw_path: str, month_pattern: str = MONTH_IN_PATH
) -> None:
    """Land the deliveries of one micro-batch in a single write; a later delivery of a month wins.

    A delivery is one file, or all part files of one Spark write. It is read whole each time a
    part of it arrives, so a month in many parts is complete however the batches cut it. Each
    delivery is bound to the service schema on its own (files may drift), then they are
    unioned. The month is the ``source_month`` column or, for a bare monthly file, the month in
    its name. The table of the latest delivery per month is as small as the batch's file list,
    so it is broadcast.
    """
    frames = [
        _delivered(spark, delivery, service, month_pattern).withColumn("_arrival", F.lit(rank))
        for rank, delivery in enumerate(deliveries(paths))
    ]
    if not frames:
        return
    batch = reduce(DataFrame.unionByName, frames)
    if len(frames) > 1:
        latest = batch.groupBy(MONTH_COL).agg(F.max("_arrival").alias("_arrival"))
        batch = batch.join(F.broadcast(latest), [MONTH_COL, "_arrival"], "left_semi")
    write_raw(batch.drop("_arrival"), raw_path)


def _arriving_files(spark: SparkSession, inbox: str, max_files_per_trigger: int) -> DataFrame:
    """Path and time of files as they arrive under ``inbox``; their content is not read."""
    return (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(inbox)
        .select("path", "modificationTime")
    )


def start_delivery_landing(
    spark: SparkSession,
    inbox: str,
    layout: LakeLayout,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    processing_time: str | None = None,
    then: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Land numbered deliveries of all services once each, when all their parts have arrived under ``inbox``.

    Files are named as :mod:`triplake.sources.deliveries` says. Each batch records its arrivals, lands
    what is complete and newer than the raw layer, and then calls ``then``, for example to refresh the
    layers above (:func:`triplake.plans.refresh.refresh`). All three do nothing where a stopped run
    had already done them, so a batch replayed after a restart changes nothing twice.
    """
    def land_batch(batch: DataFrame, batch_id: int) -> None:
        record_arrivals(batch, layout, batch_id)
        land_deliveries(batch.sparkSession, layout)
        if then is not None:
            then()

    writer = _arriving_files(spark, inbox, max_files_per_trigger).writeStream.foreachBatch(land_batch)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, processing_time).start()


def start_raw_landing(
    spark: SparkSession,
    inbox: str,
    service: str,
    raw_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    month_pattern: str = MONTH_IN_PATH,
) -> StreamingQuery:
    """Land unnumbered monthly files of one service into the raw layer as they arrive.

    The latest file of a month wins; where deliveries come in parts or out of order, number them
    and use :func:`start_delivery_landing`.

    The stream lists new files (path and time only; the content is not read by
    the listing) and each micro-batch lands its files in one write. Landing
    replaces the files' months, so re-running a batch after a failure gives the
    same raw content. The batch's file list is bounded by
    ``max_files_per_trigger`` and is the only thing brought to the driver.
    """
    listing = _arriving_files(spark, inbox, max_files_per_trigger)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.orderBy("modificationTime", "path").collect()]
        land_arrived_files(batch.sparkSession, paths, service, raw_path, month_pattern)

    writer = listing.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


# Refining --------------------------------------------------------------------------------


def refined_stream(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Refined trips of streaming feed frames, one per service, as one stream."""
    return refine_services(sources).select(*REFINED_TRIPS.column_names)


def start_refine(
    refined: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append refined rows to a Parquet dataset partitioned by service and file month.

    The file sink writes a batch's files and then records them in its commit
    log; readers of ``output_path`` see only committed files, so a batch that is
    interrupted and run again after restart appears exactly once. While the job runs inside
    :func:`triplake.sinks.unsorted.unsorted_writes`, its tasks don't hold the rows they write.
    """
    writer = (
        refined.writeStream.format("parquet")
        .partitionBy(SERVICE_COL, MONTH_COL)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start(output_path)


def read_refined_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The committed rows of a streaming refine output."""
    return spark.read.schema(table_schema(REFINED_TRIPS)).parquet(output_path)


# Indicators ------------------------------------------------------------------------------


def monthly_amount_stream(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Running mean trip total per pickup month and service over streaming feeds."""
    return indicators.monthly_amount(refined_stream(sources))


def hourly_passengers_stream(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Running mean passengers per pickup hour over streaming feeds."""
    return indicators.hourly_passengers(refined_stream(sources))


def quality_summary_stream(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Running counts of rows read, kept and rejected per service and file month."""
    return audits.quality_summary(sources)


def start_result_table(
    result: DataFrame,
    write: Callable[[DataFrame], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a small aggregate result current: after every batch ``write`` gets the complete result.

    Complete mode hands each batch the whole (small) result, so rewriting it is
    idempotent and a batch replayed after a restart leaves the same table.
    """
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write(batch))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def overwrite_parquet(path: str) -> Callable[[DataFrame], None]:
    """A result writer that replaces the Parquet dataset at ``path``."""
    def write(batch: DataFrame) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write

