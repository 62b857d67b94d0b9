"""Tables that jobs keep between steps and between runs.

Every write goes to a new folder of its own. Nothing is ever overwritten, so a
result stays readable after later runs, runs at the same time don't disturb each
other, and a stopped write is free to be retried. Old folders are left to the
storage's retention policy.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, the same after a restart.

    This is ``spark.checkpoint.dir`` when the session names one, else the folder
    given to the SparkContext for checkpoints, else the session's warehouse. A
    warehouse on a local disk is refused on a cluster, where each executor would
    write to its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.getCheckpointDir():
        folder = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]  # without this run's random part
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if folder.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet rows under ``path``, or None if there is no such path. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# Version of the stored-table layout; part of every run's namespace, so tables
# written in an older layout are never read by newer code.
LAYOUT_VERSION = 4


def fingerprint(*parts: object) -> str:
    """A short stable digest naming the inputs and parameters of a run."""
    text = "|".join(repr(p) for p in (LAYOUT_VERSION, *parts))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


class TableStore:
    """Tables that jobs write and read under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, *inputs: object) -> "TableStore":
        """The store of one job over given inputs, inside the shared folder."""
        return cls(spark, f"{shared_folder(spark)}/tillroll/{job}/{fingerprint(*inputs)}")

    def child(self, name: str) -> "TableStore":
        return TableStore(self.spark, f"{self.root}/{name}")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_folder(self, name: str) -> str:
        """A folder that no other write uses."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a new folder and return the stored rows."""
        path = self.new_folder(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class LoadedTable:
    """Rows that arrive load by load, in plain Parquet files that are only ever added.

    Each write has a folder of its own under its load's number, so writers never
    meet. A load that is written twice, at once or later, shows its rows twice; readers
    take one row per key and load.
    """

    def __init__(self, store: TableStore, name: str, schema: T.StructType):
        self.store, self.name = store, name
        self.columns = schema.fieldNames()
        self.schema = T.StructType([*schema.fields, T.StructField("load", T.LongType()), T.StructField("write", T.StringType())])

    def add(self, rows: DataFrame, load: int) -> None:
        rows.select(*self.columns).write.parquet(f"{self.store.folder(self.name)}/load={load}/write={uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """All rows with the number of their ``load``."""
        found = read_if_there(self.store.spark, self.store.folder(self.name), self.schema)
        rows = self.store.spark.createDataFrame([], self.schema) if found is None else found
        return rows.select(*self.columns, "load")
