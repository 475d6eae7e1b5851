"""Intermediate tables in the shared folder, so that a lost executor never repeats earlier steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layout import shared_root

#: Most document ids that are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1 << 20


def saved(df: DataFrame) -> DataFrame:
    """Write a frame under ``spark.checkpoint.dir`` and read it back: its lineage ends there."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/triplake/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def joined_by_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on doc_id. The ids are counted, and go to every task only when they are few."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
