"""Documentation text of the published tables, resolved from revision rows.

Documentation arrives as rows ``(doc_id, table_name, column_name, note,
revised_at)``: ``column_name`` NULL describes the table itself, and a column may
be documented several times. The note in force is the latest revision, ties
going to the higher ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import collapse_whitespace
from ..schemas import PUBLISHED_TABLES, TableSpec

_TABLE_ROW = "__table__"


def published_columns(spark: SparkSession, specs: Iterable[TableSpec] = PUBLISHED_TABLES) -> DataFrame:
    """One row per published table (``column_name`` NULL) and per column, in declared order."""
    rows = []
    for spec in specs:
        rows.append((spec.key, None, 0))
        rows.extend((spec.key, c, i + 1) for i, c in enumerate(spec.column_names))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int")


def resolve_comments(docs: DataFrame, specs: Iterable[TableSpec] = PUBLISHED_TABLES) -> DataFrame:
    """The comment in force for every published table and column.

    Returns ``(table_name, column_name, comment, position)``. A column comment is
    its note with white space collapsed, NULL when it has no note. A table
    comment is its note unchanged, ``''`` when it has none. Notes about columns a
    table does not have are dropped. The published column list is bounded by the
    table schemas, so it is small. The revision history is reduced with
    ``max_by`` over (revised_at, doc_id): an aggregate that Spark computes
    partially in each task, so a column revised very often is never gathered
    or sorted in one place. A NULL ``revised_at`` orders before any time.
    """
    spark = docs.sparkSession
    targets = published_columns(spark, specs)
    slot = F.coalesce(F.col("column_name"), F.lit(_TABLE_ROW))
    in_force = docs.groupBy("table_name", slot.alias("_slot")).agg(
        F.max_by("note", F.struct("revised_at", "doc_id")).alias("note")
    )
    joined = targets.join(
        in_force,
        (targets.table_name == in_force.table_name)
        & (F.coalesce(targets.column_name, F.lit(_TABLE_ROW)) == in_force._slot),
        "left",
    )
    comment = F.when(targets.column_name.isNull(), F.coalesce(in_force.note, F.lit(""))).otherwise(
        collapse_whitespace(in_force.note)
    )
    return joined.select(targets.table_name, targets.column_name, comment.alias("comment"), targets.position)


def comments_by_table(resolved: DataFrame) -> dict[str, dict[str | None, str | None]]:
    """Resolved comments as ``{table key: {column or None: text}}``.

    The collected frame has one row per published column, a size fixed by the
    table schemas, so bringing it to the driver is safe.
    """
    out: dict[str, dict[str | None, str | None]] = {}
    for row in resolved.select("table_name", "column_name", "comment").collect():
        out.setdefault(row.table_name, {})[row.column_name] = row.comment
    return out
