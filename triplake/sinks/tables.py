"""Writes into catalog tables: partition overwrite, full overwrite, new columns, comments, versions.

Tables are external Parquet tables over a versioned folder (:mod:`triplake.sinks.versions`). A write
puts its rows aside, records a new version, and then points the table at it: an unpartitioned table by
its location, a partitioned one by the location of each replaced partition. A query by table name
therefore sees the old rows of a partition until its new ones are complete. A job that stopped between
the record and the last partition is caught up by the next job that opens the table
(:func:`register_table`); :func:`read_version` reads any version as a whole.

Batches are aligned by name to the table's columns. New batch columns are added to the table; table
columns the batch lacks are filled with NULL; a type conflict raises.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..layout import LakeLayout, quote_identifier
from ..schemas import TableSpec
from .versions import VersionedFolder

Comments = Mapping[str | None, str | None]


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly (quotes, backslashes, line breaks)."""
    escaped = (
        text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t")
    )
    return f"'{escaped}'"


def _comment_clause(text: str | None) -> str:
    return "" if text is None else f" COMMENT {sql_string(text)}"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database (namespace) if it is missing, optionally at a given location."""
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}{loc}")


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether a (possibly quoted) qualified table name exists in the catalog."""
    return spark.catalog.tableExists(table.replace("`", ""))


def create_table(
    spark: SparkSession,
    table: str,
    spec: TableSpec,
    comments: Comments,
    location: str,
    extra_columns: Mapping[str, str] | None = None,
) -> None:
    """Create ``table`` if missing, with its table and column comments, over no rows yet.

    ``location`` is the table's versioned folder.

    ``extra_columns`` (name to SQL type) come after the declared data columns,
    before the partition keys. Partition keys get their comments here because
    Spark cannot alter a partition key's comment later.
    """
    columns = [(c.name, c.ddl_type) for c in spec.columns if c.name not in spec.partition_by]
    columns += list((extra_columns or {}).items())
    columns += [(c.name, c.ddl_type) for c in spec.columns if c.name in spec.partition_by]
    body = ",\n  ".join(f"{quote_identifier(n)} {t}{_comment_clause(comments.get(n))}" for n, t in columns)
    parts = f"\nPARTITIONED BY ({', '.join(quote_identifier(p) for p in spec.partition_by)})" if spec.partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (\n  {body}\n) USING parquet{parts}"
        f"\nLOCATION {sql_string(location + '/data/write_id=inserted')}{_comment_clause(comments.get(None) or '')}"
    )


def current_comments(spark: SparkSession, table: str) -> dict[str | None, str | None]:
    """Comments attached to a table and its columns, read from the catalog."""
    name = table.replace("`", "")
    out: dict[str | None, str | None] = {None: spark.catalog.getTable(name).description}
    for col in spark.catalog.listColumns(name):
        out[col.name] = col.description
    return out


def apply_comments(spark: SparkSession, table: str, spec: TableSpec, comments: Comments, location: str) -> None:
    """Bring the table's comments in line with ``comments``.

    Data columns and the table are altered in place. A changed partition-key
    comment cannot be altered, so the table definition is recreated over the same
    version (it is an external table, so dropping it keeps the data).
    """
    have = current_comments(spark, table)
    if any((have.get(k) or None) != (comments.get(k) or None) for k in spec.partition_by):
        extra = {}
        schema = spark.table(table).schema
        for f in schema.fields:
            if f.name not in spec.column_names:
                extra[f.name] = f.dataType.simpleString().upper()
        keep = {k: have.get(k) for k in extra}
        spark.sql(f"DROP TABLE {table}")
        create_table(spark, table, spec, {**keep, **comments}, location, extra)
        point_to_version(spark, table, VersionedFolder(spark, location))
        return
    want_table = comments.get(None) or ""
    if (have.get(None) or "") != want_table:
        spark.sql(f"COMMENT ON TABLE {table} IS {sql_string(want_table)}")
    for col in spec.column_names:
        if col in spec.partition_by or col not in comments:
            continue
        want = comments.get(col)
        if (have.get(col) or None) != (want or None):
            spark.sql(f"ALTER TABLE {table} ALTER COLUMN {quote_identifier(col)} COMMENT {sql_string(want or '')}")


_WIDENING = {
    (T.IntegerType, T.LongType), (T.ShortType, T.LongType), (T.ByteType, T.LongType),
    (T.IntegerType, T.DoubleType), (T.LongType, T.DoubleType), (T.FloatType, T.DoubleType),
}


def align_to_table(spark: SparkSession, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Reorder ``df`` to the table's columns by name, evolving the table if needed.

    Batch columns the table lacks are added to it (older rows read NULL); table
    columns the batch lacks are filled with NULL. A type that cannot be widened
    safely raises, so no value ever lands in a column of another meaning.
    """
    target = spark.table(table).schema
    have = {f.name.lower(): f for f in target.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in have]
    bad_new = [f.name for f in new if f.name in partition_by]
    if bad_new:
        raise ValueError(f"cannot add partition columns {bad_new}")
    if new:
        cols = ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString().upper()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table.replace("`", ""))
        target = spark.table(table).schema
    batch = {f.name.lower(): f for f in df.schema.fields}
    select = []
    for f in target.fields:
        src = batch.get(f.name.lower())
        if src is None:
            select.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        if src.dataType != f.dataType:
            if (type(src.dataType), type(f.dataType)) not in _WIDENING:
                raise TypeError(
                    f"column {f.name!r}: batch has {src.dataType.simpleString()}, table has {f.dataType.simpleString()}"
                )
            select.append(F.col(src.name).cast(f.dataType).alias(f.name))
        else:
            select.append(F.col(src.name).alias(f.name))
    return df.select(*select)


def _partition_clause(partition: str) -> str:
    values = (value.split("=", 1) for value in partition.split("/"))
    return f"PARTITION ({', '.join(f'{quote_identifier(k)} = {sql_string(v)}' for k, v in values)})"


_VERSION = "lake.version"


def _pointed_version(spark: SparkSession, table: str) -> int:
    value = spark.sql(f"SHOW TBLPROPERTIES {table} ('{_VERSION}')").first()["value"]
    return int(value) if value.isdigit() else 0


def point_to_version(spark: SparkSession, table: str, data: VersionedFolder) -> None:
    """Make a table show the current version of its folder; only partitions that differ are touched."""
    latest, shown = data.latest(), _pointed_version(spark, table)
    if latest == shown:
        return
    before, parts = data.parts(shown), data.parts()
    # Without a number, a job that takes over from a stopped one checks every partition.
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_VERSION}' = 'moving')")
    if "" in parts:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string(data.location(parts['']))}")
    else:
        known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        held = {name: part for name, part in parts.items() if part.rows}
        moved = {name: f"LOCATION {sql_string(data.location(p))}" for name, p in held.items() if before.get(name) != p}
        for name in sorted(moved.keys() & known):
            spark.sql(f"ALTER TABLE {table} {_partition_clause(name)} SET {moved[name]}")
        new = " ".join(f"{_partition_clause(name)} {moved[name]}" for name in sorted(moved.keys() - known))
        if new:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {new}")
        for name in sorted(known - held.keys()):
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition_clause(name)}")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_VERSION}' = '{latest}')")
    spark.catalog.refreshTable(table.replace("`", ""))


def _stored_columns(spark: SparkSession, data: VersionedFolder) -> dict[str, str]:
    """Columns in the files of the current version (name to SQL type), none without rows."""
    held = [data.location(p) for p in data.parts().values() if p.rows]
    if not held:
        return {}
    schema = spark.read.option("mergeSchema", "true").option("basePath", f"{data.path}/data").parquet(*held).schema
    return {f.name: f.dataType.simpleString().upper() for f in schema.fields if f.name != "write_id"}


def register_table(
    spark: SparkSession,
    layout: LakeLayout,
    spec: TableSpec,
    comments: Comments | None = None,
    new_columns: Mapping[str, str] | None = None,
    data: VersionedFolder | None = None,
) -> str:
    """Make the table of ``spec`` known to the catalog and show the current version of its files.

    A catalog may have lost the table, or never have known it, as in a task of its own. All
    partitions and later added columns found in the files belong to it again. A known table
    keeps its columns and comments. Returns the table name.
    """
    table, data = layout.table_name(spec), data or VersionedFolder(spark, layout.table_path(spec))
    ensure_database(spark, layout.database(spec.layer), layout.database_path(spec.layer))
    if not table_exists(spark, table):
        found = _stored_columns(spark, data) | dict(new_columns or {})
        extra = {name: kind for name, kind in found.items() if name not in spec.column_names}
        create_table(spark, table, spec, spec.default_comments() if comments is None else comments, data.path, extra)
    point_to_version(spark, table, data)
    return table


def publish(
    spark: SparkSession,
    df: DataFrame,
    layout: LakeLayout,
    spec: TableSpec,
    comments: Comments | None = None,
    origins: Mapping[str, str] | None = None,
    emptied: Iterable[str] = (),
    arranged: bool = False,
) -> str:
    """Write ``df`` into the published table of ``spec`` and return the table name.

    Creates the database and the table when missing. A partitioned table gets only the partitions
    present in ``df`` replaced, and those named in ``emptied``; an unpartitioned table is replaced
    whole. Readers see the old rows until the new ones are complete, also when the write fails.
    ``origins`` records what each partition was made from. Rows that are ``arranged`` keep their
    division into files. Without ``comments`` a new table gets the
    built-in ones and a known table keeps those it has.
    """
    new = {f.name: f.dataType.simpleString().upper() for f in df.schema.fields}
    data = VersionedFolder(spark, layout.table_path(spec))
    table = register_table(spark, layout, spec, comments, new, data)
    aligned = align_to_table(spark, df, table, spec.partition_by)
    # Rows are brought together by partition first, else every task would add a file to every
    # partition; adaptive execution splits a large partition over several tasks.
    if spec.partition_by and not arranged:
        aligned = aligned.hint("rebalance", *spec.partition_by)
    data.replace(aligned, spec.partition_by, origins, emptied)
    point_to_version(spark, table, data)
    if comments is not None:
        apply_comments(spark, table, spec, comments, data.path)
    return table


def read_version(spark: SparkSession, layout: LakeLayout, spec: TableSpec, version: int | None = None) -> DataFrame:
    """All rows of one version of a published table (the current one by default), in the table's columns."""
    data = VersionedFolder(spark, layout.table_path(spec))
    schema = spark.table(register_table(spark, layout, spec, data=data)).schema
    rows = data.read(schema, version)
    return spark.createDataFrame([], schema) if rows is None else rows


def restore_version(spark: SparkSession, layout: LakeLayout, spec: TableSpec, version: int) -> int:
    """Undo later writes to a published table: an earlier version becomes current again, as a new one.

    The layer below is not changed: refreshing from it brings its rows back.
    """
    data = VersionedFolder(spark, layout.table_path(spec))
    restored = data.restore(version)
    register_table(spark, layout, spec, data=data)
    return restored


def remove_partitions(spark: SparkSession, layout: LakeLayout, spec: TableSpec, partitions: Iterable[str]) -> bool:
    """Take partitions out of a published table; earlier versions keep them. False if it has none of them."""
    data = VersionedFolder(spark, layout.table_path(spec))
    removed = data.remove(partitions)
    register_table(spark, layout, spec, data=data)
    return removed
