"""Parquet tables stored by partition, of which a job reads and replaces only its own.

Every write adds one folder to the table, ``table_write=<number>-<kind>-<id>/<column>=<value>``,
and counts from the moment it has finished. Rows of a partition are those of the last write that replaced
it and of all that added to it since. No write changes or deletes files, so a reader keeps what
it has, and a job that stops halfway leaves the table as it was. Replaced files stay until an
operator of the cluster removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.session import new_run_folder


def written(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` written to ``folder`` and read back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished, in the order of their names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().getParent().toString() for f in found)


WRITE = "table_write"


def _numbered(path: str) -> int:
    return int(path.rsplit(f"/{WRITE}=", 1)[1].split("-")[0])


def write_exists(spark: SparkSession, folder: str, number: int | None = None) -> bool:
    """Whether the table in ``folder`` has a finished write, or one of this ``number``."""
    found = finished_folders(spark, f"{folder}/*")
    return bool(found) if number is None else number in map(_numbered, found)


def add_partitions(rows: DataFrame, folder: str, column: str, number: int | None = None,
                   replace: bool = True, emptied: list[str] = ()) -> None:
    """Add ``rows`` to the table in ``folder`` as one write.

    With ``replace`` they take the place of all rows in the partitions that they fall into, and
    partitions of the values ``emptied`` lose theirs. Writes count in the order of their
    numbers; without one a write comes last. Each partition is written by one task or a few,
    not by every task.
    """
    spark = rows.sparkSession
    if number is None:
        number = max(map(_numbered, finished_folders(spark, f"{folder}/*")), default=-1) + 1
    kind = "replace" if replace else "add"
    target = f"{folder}/{WRITE}={number:010d}-{kind}-{uuid.uuid4().hex}"
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    for value in emptied:
        rows.limit(0).drop(column).write.parquet(
            f"{target}/{names.getPartitionPathString(column, value)}")
    rows.hint("rebalance", column).write.partitionBy(column).mode("append").parquet(target)


def read_partitions(spark: SparkSession, folder: str, schema: T.StructType,
                    column: str) -> DataFrame:
    """The rows that the table in ``folder`` has now; a filter on ``column`` skips files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/{column}=*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    parts: dict[str, list] = {}
    for part in found:
        parts.setdefault(part.getPath().getParent().toString(), []).append(part.getPath())
    current: dict[str, list[str]] = {}
    for write in finished_folders(spark, f"{folder}/*"):
        replaces = write.rsplit("-", 2)[1] == "replace"
        for part in parts.get(write, []):
            before = [] if replaces else current.get(part.getName(), [])
            current[part.getName()] = [*before, f"{write}/{part.getName()}"]
    paths = [path for part in current.values() for path in part]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(
        schema.names)


class ServerTables:
    """Tables below one folder, partitioned by server, seen through a set of servers.

    ``read`` returns only the rows of ``servers`` and ``write`` replaces only these, so a job
    that knows nothing of other servers leaves their rows alone. Tables of ``stored`` are
    kept; all others belong to this object and lie in the work folder. ``fleet`` is the same
    folder with all servers.
    """

    def __init__(self, spark: SparkSession, root: str, stored: dict, servers: list | None = None):
        self.spark, self.root, self.stored = spark, root.rstrip("/"), stored
        self.servers = servers
        self.fleet = self if servers is None else ServerTables(spark, root, stored)
        self._own: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return name in self._own or (
            name in self.stored and write_exists(self.spark, self.path(name)))

    def read(self, name: str) -> DataFrame:
        if name in self._own:
            return self._own[name]
        rows = read_partitions(self.spark, self.path(name), self.stored[name], "server_name")
        return rows if self.servers is None else rows.where(
            F.col("server_name").isin(self.servers))

    def write(self, name: str, rows: DataFrame) -> None:
        """Make ``rows`` the rows of these servers; a server without rows keeps none."""
        new = written(rows, new_run_folder(self.spark, name))
        if name in self.stored:
            self._replace(name, new)
        else:
            self._own[name] = new

    def _replace(self, name: str, rows: DataFrame) -> None:
        rows = rows.select(self.stored[name].names)
        gone = (self.read(name).select("server_name").distinct()
                .join(rows.select("server_name").distinct(), "server_name", "left_anti"))
        add_partitions(rows, self.path(name), "server_name",
                       emptied=[server for (server,) in gone.collect()])

    def promote(self, staged: str, name: str) -> None:
        """Make the rows of the table ``staged`` those of ``name``."""
        self._replace(name, self.read(staged))

    def append(self, name: str, rows: DataFrame) -> None:
        """Add ``rows`` to those that their servers have."""
        add_partitions(rows.select(self.stored[name].names), self.path(name), "server_name",
                       replace=False)
