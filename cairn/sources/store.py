"""A folder of Parquet tables whose writes are all-or-nothing.

Parquet folders cannot be updated in place, and overwriting a folder that the same plan
reads from destroys it. So every write of a table lands in a new folder, and only after
Spark has committed that folder is a one-row commit record appended to the store's log.
Readers take the newest committed version. A job that stops half way leaves the previous
version readable; the unfinished folder is never referenced.

Appends commit a version that lists the previous files plus the new folder, so an append
does not rewrite existing rows.

Executors find the newest record of each table in the log; that one row per table is all the
driver reads. Superseded versions stay until ``keep_versions`` or ``remove_superseded`` says
otherwise, and only folders that the same store object wrote are ever deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("schema_json", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


class TableStore:
    """Versioned Parquet tables under one root folder, for a single writer.

    Several threads of that writer may write different tables at once. With
    ``keep_versions`` every write also removes older versions than the newest so many; a
    frame read from a removed version can no longer be evaluated.
    """

    def __init__(self, spark: SparkSession, root: str, keep_versions: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self.keep_versions = keep_versions
        self._heads: dict | None = None
        self._lock = threading.RLock()
        self._folders: dict[str, list[str]] = {}
        self._versions: dict[str, dict[int, dict]] = {}

    def _load_heads(self) -> dict:
        """Newest commit record per table, read from the log once per store object.

        The store assumes a single writer, so after the first read the object keeps its
        view current by recording its own commits.
        """
        with self._lock:
            if self._heads is None:
                heads = {}
                path, files = self._file_system(self.log_path)
                if files.exists(path):
                    newest = (self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
                              .groupBy("table_name")
                              .agg(F.max_by(F.struct("version", "paths", "schema_json"),
                                            "version").alias("head")))
                    heads = {row["table_name"]: row["head"].asDict() for row in newest.collect()}
                self._heads = heads
            return self._heads

    def _head(self, name: str):
        return self._load_heads().get(name)

    def exists(self, name: str) -> bool:
        return self._head(name) is not None

    def version(self, name: str) -> int:
        head = self._head(name)
        return int(head["version"]) if head else 0

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The newest version of a table, or an earlier one that this object wrote."""
        head = self._head(name) if version is None else self._versions[name][version]
        if head is None:
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return self._frame(head["paths"], T.StructType.fromJson(json.loads(head["schema_json"])))

    def _frame(self, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(self, name: str, paths: list[str], schema: T.StructType) -> int:
        with self._lock:  # two jobs must not append to the log at the same time
            version = self.version(name) + 1
            record = self.spark.range(0, 1, 1, 1).select(
                F.lit(name).alias("table_name"), F.lit(version).cast("long").alias("version"),
                F.array(*[F.lit(p) for p in paths]).cast("array<string>").alias("paths"),
                F.lit(schema.json()).alias("schema_json"),
                F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("committed_at"))
            record.write.mode("append").parquet(self.log_path)
            head = {"version": version, "paths": list(paths), "schema_json": schema.json()}
            self._load_heads()[name] = head
            self._versions.setdefault(name, {})[version] = head
        if self.keep_versions:
            self.remove_superseded(name, self.keep_versions)
        return version

    def _new_folder(self, name: str) -> str:
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        self._folders.setdefault(name, []).append(folder)
        return folder

    def versions(self, name: str) -> list[int]:
        """Versions written by this object that are still stored, oldest first."""
        return sorted(self._versions.get(name, {}))

    def remove_superseded(self, name: str, keep: int) -> int:
        """Delete the files that only versions older than the newest ``keep`` refer to.

        Returns the number of folders deleted. Folders that this object did not write, such
        as those of an earlier run or of an adopted table, are left alone.
        """
        if keep < 1:
            raise ValueError("the current version cannot be removed")
        versions = self._versions.get(name, {})
        gone = [versions.pop(v) for v in self.versions(name)[:-keep]]
        used = {path for head in versions.values() for path in head["paths"]}
        removed = 0
        for folder in list(self._folders.get(name, [])):
            parts = {path for head in gone for path in head["paths"]
                     if path == folder or path.startswith(f"{folder}/")}
            if parts and not any(path.startswith(folder) for path in used):
                parts = {folder}
                self._folders[name].remove(folder)
            for part in parts - used:
                path, files = self._file_system(part)
                files.delete(path, True)
                removed += 1
        return removed

    def _file_system(self, folder: str):
        """A folder's path and the file system that Spark itself reads and writes it with."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def write(self, name: str, df: DataFrame) -> int:
        """Replace the table's contents with ``df``; returns the committed version."""
        folder = self._new_folder(name)
        df.write.mode("errorifexists").parquet(folder)
        return self._commit(name, [folder], df.schema)

    def append(self, name: str, df: DataFrame) -> int:
        """Add the rows of ``df``, matched to the table's columns by name."""
        head = self._head(name)
        if head is None:
            return self.write(name, df)
        current = self.read(name)
        aligned = align_to(df, current.schema)
        folder = self._new_folder(name)
        aligned.write.mode("errorifexists").parquet(folder)
        return self._commit(name, list(head["paths"]) + [folder], current.schema)

    def adopt(self, name: str, paths: list[str], schema: T.StructType | None = None) -> int:
        """Commit existing Parquet files as a new version of ``name`` without copying.

        The files are only read, never changed: a later write of the table lands in a
        new folder of this store.
        """
        if schema is None:
            schema = self.spark.read.parquet(*paths).schema
        return self._commit(name, list(paths), schema)

    def promote(self, staged: str, name: str) -> int:
        """Make the rows of the table ``staged`` those of ``name``, without copying them."""
        head = self._head(staged)
        return self._commit(name, head["paths"], T.StructType.fromJson(
            json.loads(head["schema_json"])))

    def create_if_absent(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table with ``schema`` unless one exists; True when created."""
        if self.exists(name):
            return False
        self._commit(name, [], schema)
        return True


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast to the declared types.

    A column the frame lacks is an error rather than a silent NULL.
    """
    have = {f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"rows lack columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
