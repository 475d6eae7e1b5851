"""Where the layers of a lake live: the raw folder, the two databases and side outputs.

A cluster names its shared storage in ``spark.checkpoint.dir``; every job output
and streaming checkpoint of a run is placed under it, never in a machine-local
folder. Only a local session without that setting gets a private temporary
folder, as in tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from .schemas import TableSpec


@dataclass(frozen=True)
class LakeLayout:
    """Locations and names of one lake.

    ``root`` holds the raw datasets (one per service, partitioned by file month),
    side outputs and the folders of the two databases.
    """

    root: str
    refined_db: str = "refined"
    trusted_db: str = "trusted"

    @property
    def raw_root(self) -> str:
        return f"{self.root}/raw"

    def raw_path(self, service: str) -> str:
        return f"{self.raw_root}/{service}"

    @property
    def rejected_path(self) -> str:
        return f"{self.root}/rejected/trips"

    def database(self, layer: str) -> str:
        return {"refined": self.refined_db, "trusted": self.trusted_db}[layer]

    def database_path(self, layer: str) -> str:
        return f"{self.root}/{self.database(layer)}.db"

    def table_path(self, spec: TableSpec) -> str:
        return f"{self.database_path(spec.layer)}/{spec.name}"

    def table_name(self, spec: TableSpec) -> str:
        """Qualified, quoted name of a published table."""
        return f"{quote_identifier(self.database(spec.layer))}.{quote_identifier(spec.name)}"

    def report_path(self, name: str) -> str:
        """Folder of an audit report the jobs append to (landing status, rejected requests)."""
        return f"{self.root}/reports/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def quote_identifier(name: str) -> str:
    """A Spark SQL identifier in backticks, with embedded backticks doubled."""
    return "`" + name.replace("`", "``") + "`"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local session, a private temporary folder
    is created and set, so that tests run anywhere. On a cluster a missing
    setting is an error: a machine-local folder would not be seen by executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="triplake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_layout(spark: SparkSession, base: str | None = None, prefix: str = "run") -> LakeLayout:
    """A new, empty lake for one run: a unique folder and unique database names.

    Runs never share tables, so reruns and concurrent runs cannot disturb each other.
    """
    base = (base or shared_root(spark)).rstrip("/")
    tag = re.sub(r"[^a-z0-9_]", "_", prefix.lower()) + "_" + uuid.uuid4().hex[:12]
    return LakeLayout(root=f"{base}/triplake/{tag}", refined_db=f"{tag}_refined", trusted_db=f"{tag}_trusted")
