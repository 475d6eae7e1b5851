"""Deliveries of monthly files that arrive in parts, in any order and some of them twice.

The path of a part file states what it belongs to, as in
``yellow_tripdata_2023-01_delivery2_part3of4``: service, month, number of the delivery, and how many
parts it has. Arrivals are recorded as they come. A delivery is landed once, when its last part is
there, and only over an older one: the raw layer records which delivery each month holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..layout import LakeLayout
from ..schemas import MONTH_COL, SERVICE_COL
from ..sinks.versions import VersionedFolder
from .feeds import choose_services
from .raw import month_of_partition, prepare_raw, write_raw

#: Service, month, delivery number, part and number of parts in a path.
PART_NAME = r"([a-z]+)_tripdata_(\d{4}-\d{2})_delivery(\d+)_part(\d+)of(\d+)"

ARRIVALS = "path string, service string, source_month date, delivery_no int, part int, parts int"


def named_parts(files: DataFrame) -> DataFrame:
    """What each path in ``files`` says that it holds; all nulls but the path where it says nothing."""
    def group(k: int):
        return F.nullif(F.regexp_extract("path", PART_NAME, k), F.lit(""))

    return files.select(
        "path", group(1).alias(SERVICE_COL), F.to_date(F.concat(group(2), F.lit("-01"))).alias(MONTH_COL),
        group(3).cast("int").alias("delivery_no"), group(4).cast("int").alias("part"), group(5).cast("int").alias("parts"),
    )


def record_arrivals(files: DataFrame, layout: LakeLayout, batch: int) -> None:
    """Keep the part files of one batch of arrivals; recording a batch again changes nothing."""
    named_parts(files).coalesce(1).write.mode("overwrite").parquet(f"{layout.report_path('arrivals')}/batch={batch}")


def delivery_status(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """Every delivery of which a part arrived: (service, source_month, delivery_no, status, files).

    ``status`` is ``incomplete`` while a part is missing, ``current`` for the highest complete number of
    a service-month, and ``superseded`` for lower complete ones. ``files`` holds one path per part.
    """
    try:
        arrivals = spark.read.schema(ARRIVALS).parquet(layout.report_path("arrivals"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        arrivals = spark.createDataFrame([], ARRIVALS)
    keys = [SERVICE_COL, MONTH_COL, "delivery_no"]
    once = arrivals.where(F.col("delivery_no").isNotNull()).groupBy(*keys, "part").agg(F.min("path").alias("path"), F.max("parts").alias("parts"))
    deliveries = once.groupBy(*keys).agg(
        (F.count("part") >= F.max("parts")).alias("complete"), F.sort_array(F.collect_list("path")).alias("files")
    )
    newest = F.max(F.when(F.col("complete"), F.col("delivery_no"))).over(Window.partitionBy(SERVICE_COL, MONTH_COL))
    status = F.when(~F.col("complete"), "incomplete").when(F.col("delivery_no") == newest, "current").otherwise("superseded")
    return deliveries.withColumn("status", status).select(*keys, "status", "files")


def land_deliveries(spark: SparkSession, layout: LakeLayout) -> list[tuple]:
    """Land the complete deliveries that are newer than what the raw layer holds: (service, month, number) of each.

    Parts are bound to the service schema delivery by delivery, as their columns may drift. All months
    of a service become current in one step. The list of part files is all that reaches the driver.
    """
    current = delivery_status(spark, layout).where("status = 'current'").collect()
    landed = []
    for service in choose_services({d.service for d in current}) if current else []:
        held = VersionedFolder(spark, layout.raw_path(service)).parts()
        numbers = {month_of_partition(name): int(part.origin or 0) for name, part in held.items()}
        ready = [d for d in current if d.service == service and d.delivery_no > numbers.get(d.source_month, 0)]
        if not ready:
            continue
        rows = [prepare_raw(spark.read.parquet(*d.files), service, d.source_month) for d in ready]
        write_raw(reduce(DataFrame.unionByName, rows), layout.raw_path(service), {d.source_month: str(d.delivery_no) for d in ready})
        landed += [(service, d.source_month, d.delivery_no) for d in ready]
    return landed
