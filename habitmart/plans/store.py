"""A mart whose tables are replaced atomically for readers.

A run writes its tables into a new folder with a random name and publishes them by replacing
one small file, which names the folder of each table.  A reader looks at that file once and
opens all tables from what it says, so it never mixes two runs and never sees a table that is
only half written; a run that stops early has changed nothing for anyone.

File access goes through the session's Hadoop file system, so the root may be any address that
the cluster can write to.  Writers of different tables take turns; the last of several writers
of the same tables wins as a whole.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_pointer(spark: SparkSession, path: str) -> str | None:
    """The text that :func:`write_pointer` last put at ``path``."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_pointer(spark: SparkSession, path: str, text: str) -> None:
    """Replace the small file at ``path``; readers find the old text or the new one."""
    context = spark.sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    target, fresh = hadoop.Path(path), hadoop.Path(f"{path}-{uuid.uuid4().hex}")
    files = target.getFileSystem(conf)
    stream = files.create(fresh, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename = getattr(hadoop, "Options$Rename")
    options = context._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(files.getUri(), conf).rename(files.makeQualified(fresh), files.makeQualified(target), options)


class Run:
    """Tables of one run, not visible to readers until they are published."""

    def __init__(self, folder: str):
        self.folder = folder
        self.tables: dict[str, str] = {}

    def write(self, name: str, frame: DataFrame) -> int:
        """Write a table; return its number of rows."""
        counted = Observation()
        frame.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{self.folder}/{name}")
        self.tables[name] = f"{self.folder}/{name}"
        return int(counted.get["n"])


class PublishedMart:
    """The tables that were published when this was opened."""

    def __init__(self, spark: SparkSession, tables: dict[str, str]):
        self.spark = spark
        self.tables = tables

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise FileNotFoundError(f"the mart has no published table {name!r}")
        return self.spark.read.parquet(self.tables[name])


class MartStore:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pointer = f"{self.root}/published.json"

    def current(self) -> PublishedMart:
        """What is published now; tables read from it belong together."""
        return PublishedMart(self.spark, json.loads(read_pointer(self.spark, self._pointer) or "{}"))

    def tables(self) -> list[str]:
        return sorted(self.current().tables)

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def new_run(self) -> Run:
        return Run(f"{self.root}/run-{uuid.uuid4().hex}")

    def publish(self, run: Run, drop: tuple[str, ...] = ()) -> None:
        """Show all tables of ``run`` at once, and no longer those named in ``drop``."""
        kept = {name: path for name, path in self.current().tables.items() if name not in drop}
        write_pointer(self.spark, self._pointer, json.dumps(kept | run.tables, indent=1))

    def replace(self, name: str, frame: DataFrame) -> int:
        """Replace one table as a whole; return its number of rows."""
        run = self.new_run()
        count = run.write(name, frame)
        self.publish(run)
        return count
