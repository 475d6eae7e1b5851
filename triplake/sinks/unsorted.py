"""Partitioned writes whose tasks never hold their rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Most files that a task keeps open at once; only rows of further partitions are sorted.
OPEN_FILES = 32

_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Inside, partitioned writes, those of running file streams too, keep a file open per partition.

    Spark otherwise sorts each task's rows by partition first, which takes memory for all of them,
    and a month that arrives as one file is written by one task.
    """
    before = spark.conf.get(_SETTING)
    spark.conf.set(_SETTING, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_SETTING, before)
