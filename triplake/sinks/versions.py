"""Datasets whose writes show all at once or not at all, with earlier versions kept readable.

New rows go to a folder of their own; one small record then makes them current:

* ``data/write_id=<id>/<partition folders>`` holds the rows of one write and is never changed;
* ``versions/version=<n>`` lists the partitions of version n: the write that holds each one, its
  number of rows and its origin (what it was made from, such as a delivery or another write).

The record is a single file, which the file system puts in place in one step. A write that stops
before that leaves the last version as it was, and the next attempt needs no cleaning up. Readers
keep the version they started with. The driver holds one entry per partition, never per row or
file. One job at a time may write a dataset.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RECORD = "partition string, write_id string, rows long, origin string"


@dataclass(frozen=True)
class Part:
    """One partition of a version. ``partition`` is its folder, as in ``service=green/source_month=2023-01-01``
    (empty for a dataset without partitions); one without rows has no folder and is not read."""

    partition: str
    write_id: str
    rows: int
    origin: str | None = None


def partition_name(**values: object) -> str:
    """The folder of a partition from its key values, in order."""
    return "/".join(f"{key}={value}" for key, value in values.items())


class VersionedFolder:
    """A dataset under ``path``; see the module's description.

    An object knows the versions that were there when it was first asked, and those it adds itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._loaded: dict[int, dict[str, Part]] = {0: {}}

    @cached_property
    def _records(self) -> dict[int, list[str]]:
        """Files of each version's record; a commit that stopped midway has none and doesn't count."""
        try:
            files = self.spark.read.schema(_RECORD).parquet(f"{self.path}/versions").inputFiles()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        found: dict[int, list[str]] = {}
        for file in files:
            found.setdefault(int(re.search(r"/version=(\d+)/[^/]*$", file)[1]), []).append(file)
        return found

    def latest(self) -> int:
        """Number of the current version; 0 when nothing was written yet."""
        return max([*self._loaded, *self._records])

    def parts(self, version: int | None = None) -> dict[str, Part]:
        """Partitions of a version (the current one by default) by their names."""
        version = self.latest() if version is None else version
        if version not in self._loaded:
            if version not in self._records:
                raise ValueError(f"{self.path} has no version {version}")
            rows = self.spark.read.schema(_RECORD).parquet(*self._records[version]).collect()
            self._loaded[version] = {r.partition: Part(**r.asDict()) for r in rows}
        return self._loaded[version]

    def location(self, part: Part) -> str:
        return f"{self.path}/data/write_id={part.write_id}/{part.partition}".rstrip("/")

    def read(
        self, schema: T.StructType, version: int | None = None, partitions: Iterable[str] | None = None
    ) -> DataFrame | None:
        """Rows of a version, all or of some partitions; None when there are none.

        Filters on partition columns prune folders.
        """
        parts = self.parts(version)
        chosen = parts if partitions is None else parts.keys() & set(partitions)
        held = [self.location(parts[name]) for name in sorted(chosen) if parts[name].rows]
        if not held:
            return None
        stored = T.StructType([*schema.fields, T.StructField("write_id", T.StringType())])
        files = self.spark.read.schema(stored).option("basePath", f"{self.path}/data").parquet(*held)
        return files.select(*schema.fieldNames())

    def write(self, df: DataFrame, partition_by: Iterable[str] = (), origins: Mapping[str, str] | None = None) -> dict[str, Part]:
        """Write rows aside, without making them current, and return the partitions they fill.

        ``origins`` names what partitions were made from.
        """
        keys, write_id = list(partition_by), uuid.uuid4().hex
        folder = f"{self.path}/data/write_id={write_id}"
        df.write.partitionBy(*keys).parquet(folder)
        # Counting reads no column, only the files' footers.
        named = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys])
        counts = self.spark.read.schema(df.schema).parquet(folder).groupBy(named.alias("partition")).count().collect()
        if not keys and not counts:
            counts = [("", 0)]
        return {name: Part(name, write_id, rows, (origins or {}).get(name)) for name, rows in counts}

    def commit(self, parts: Iterable[Part]) -> int:
        """Make exactly these partitions the current version and return its number."""
        version, parts = self.latest() + 1, list(parts)
        text = json.dumps([asdict(p) for p in parts])
        record = self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{_typed(_RECORD)}>>")))
        # Append, as a commit that stopped earlier may have left the folder without a record.
        record.write.mode("append").parquet(f"{self.path}/versions/version={version}")
        self._loaded[version] = {p.partition: p for p in parts}
        return version

    def replace(
        self, df: DataFrame, partition_by: Iterable[str] = (), origins: Mapping[str, str] | None = None, emptied: Iterable[str] = ()
    ) -> dict[str, Part]:
        """Replace the partitions that ``df`` has rows for, in one step; all others stay.

        ``emptied`` names partitions that are replaced even if ``df`` has no rows for them. A dataset
        without partitions is replaced whole. Returns the new partitions.
        """
        new = self.write(df, partition_by, origins)
        for name in emptied:
            new.setdefault(name, Part(name, "", 0, (origins or {}).get(name)))
        if new:
            self.commit((self.parts() | new).values())
        return new

    def remove(self, partitions: Iterable[str]) -> bool:
        """Take partitions out of the current version; False, and no new version, if none was in it."""
        have, gone = self.parts(), set(partitions)
        if not gone & set(have):
            return False
        self.commit(part for name, part in have.items() if name not in gone)
        return True

    def restore(self, version: int) -> int:
        """Make an earlier version current again, as a new version; none is lost."""
        return self.commit(self.parts(version).values())


def _typed(columns: str) -> str:
    return ", ".join(c.strip().replace(" ", ": ", 1) for c in columns.split(","))
