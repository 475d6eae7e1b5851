"""Service feeds: monthly trip files, bound to their service's declared schema.

A feed is one service's stream of monthly files. Two shapes are supported:

* a table whose ``source_month`` column names the file each row came in
  (:func:`read_feed_table`), and
* a folder of monthly files named by a template (:func:`read_monthly_files`).

Files drift over time: columns change order and case, integers widen, new
columns appear. :func:`enforce_schema` binds a frame to the declared schema by
column name, never by position.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import nan_to_null
from ..schemas import MONTH_COL, SERVICE_COL, SERVICES, feed_schema

# Widening casts accepted when binding a file to its schema: (from, to).
_SAFE_WIDENING = {
    (T.ByteType, T.LongType), (T.ShortType, T.LongType), (T.IntegerType, T.LongType),
    (T.ByteType, T.DoubleType), (T.ShortType, T.DoubleType), (T.IntegerType, T.DoubleType),
    (T.LongType, T.DoubleType), (T.FloatType, T.DoubleType),
    (T.TimestampType, T.TimestampNTZType),
}


def _column_index(df: DataFrame) -> dict[str, str]:
    index: dict[str, str] = {}
    for name in df.columns:
        key = name.lower()
        if key in index:
            raise ValueError(f"columns {index[key]!r} and {name!r} differ only in case")
        index[key] = name
    return index


def _bind(df: DataFrame, source: str, target: T.StructField) -> "F.Column":
    have = df.schema[source].dataType
    want = target.dataType
    col = F.col(source)
    if have != want:
        if (type(have), type(want)) not in _SAFE_WIDENING and not isinstance(have, T.NullType):
            raise TypeError(f"column {source!r} is {have.simpleString()}, expected {want.simpleString()}")
        col = col.cast(want)
    if isinstance(want, T.DoubleType):
        col = nan_to_null(col)
    return col.alias(target.name)


def enforce_schema(
    df: DataFrame,
    schema: T.StructType | str,
    keep: Iterable[str] = (MONTH_COL,),
    extra_columns: Iterable[str] = (),
) -> DataFrame:
    """Bind ``df`` to a declared schema by column name, ignoring case.

    Output columns are the schema's fields in declared order, then ``keep`` and
    ``extra_columns`` when present. A declared field missing from ``df`` becomes
    a typed NULL; columns not asked for are dropped. Integers and floats widen to
    the declared type; NaN in a double field becomes NULL. Any other type
    mismatch raises instead of silently corrupting values.
    """
    if isinstance(schema, str):
        schema = feed_schema(schema)
    index = _column_index(df)
    cols = []
    for target in schema.fields:
        source = index.get(target.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(target.dataType).alias(target.name))
        else:
            cols.append(_bind(df, source, target))
    declared = {f.name.lower() for f in schema.fields}
    for name in list(keep) + list(extra_columns):
        source = index.get(name.lower())
        if source is None or name.lower() in declared:
            continue
        col = F.col(source)
        if isinstance(df.schema[source].dataType, T.DoubleType):
            col = nan_to_null(col)
        cols.append(col.alias(name))
    return df.select(*cols)


def stamp_lineage(df: DataFrame, service: str, source_month: dt.date | None = None) -> DataFrame:
    """Stamp the service and the first day of the file's month on every row.

    Without ``source_month`` the frame must already carry it (a feed table).
    """
    cols = {SERVICE_COL: F.lit(service)}
    if source_month is not None:
        cols[MONTH_COL] = F.lit(source_month.replace(day=1))
    elif MONTH_COL not in df.columns:
        raise ValueError("a source_month column or value is required")
    else:
        cols[MONTH_COL] = F.col(MONTH_COL).cast("date")
    return df.withColumns(cols)


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one service's feed table: trip rows plus the ``source_month`` of their file."""
    return spark.read.parquet(path)


def read_feed_tables(spark: SparkSession, folder: str, services: Iterable[str] = SERVICES) -> dict[str, DataFrame]:
    """Feed tables ``<folder>/<service>_trips.parquet`` for each service."""
    return {s: read_feed_table(spark, f"{folder}/{s}_trips.parquet") for s in services}


def read_monthly_files(
    spark: SparkSession,
    template: str,
    service: str,
    months: Iterable[dt.date],
) -> tuple[DataFrame | None, list[dt.date]]:
    """Read the monthly files of one service named by ``template``.

    ``template`` has ``{service}`` and ``{month}`` (``yyyy-MM``) slots. Each file
    is bound to the service schema on its own, because one multi-file read cannot
    reconcile files whose column types differ; the bound files are then unioned.
    Returns the rows stamped with lineage (or None) and the months without a file.
    A file that exists but cannot be read or bound raises.
    """
    parts, missing = [], []
    for month in months:
        path = template.format(service=service, month=month.strftime("%Y-%m"))
        try:
            df = spark.read.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                missing.append(month)
                continue
            raise
        bound = enforce_schema(df, service, keep=())
        parts.append(stamp_lineage(bound, service, month))
    if not parts:
        return None, missing
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, missing


def choose_services(services: Iterable[str] | None = None) -> list[str]:
    """Normalise a list of service names (case and spaces ignored); all services when None.

    Returns the chosen services in the lake's order; an unknown name raises.
    """
    if services is None:
        return list(SERVICES)
    wanted = {s.strip().lower() for s in services if s is not None}
    unknown = sorted(wanted - set(SERVICES))
    if unknown:
        raise ValueError(f"unknown services: {unknown}")
    return [s for s in SERVICES if s in wanted] or list(SERVICES)
