"""Table snapshots and database backups as distributed exports.

A snapshot writes each table to every destination folder, where it takes the place of the
previous one, whose files stay, and reports a manifest counted from what was written. The copy to a
second destination reads the first destination's files, so the manifest also checks the
copy. A backup holds all that the catalog stores about each database. It is told by digests
which databases have changed since the last one, and only their rows are written again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.plans.refresh import (HISTORY_KEYS, REFRESH_DAY, STATE_AND_HISTORY, STORED,
                                 read_extracts, run_refresh, seed_store, whole_history)
from cairn.session import new_run_folder
from cairn.sources.partitions import finished_folders, written
from cairn.sources.store import TableStore
from cairn.sources.tables import read_table

DATABASE = ["server_name", "database_name"]
MANIFEST = T.StructType([T.StructField(name, T.LongType() if name == "row_count" else T.StringType())
                         for name in (*DATABASE, "table_name", "digest", "row_count", "run")])
SNAPSHOT_TABLES = ["column_state", "column_history", "project_cells", "projects"]


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame],
                    destinations: dict[str, str]) -> DataFrame:
    """Export every table to every destination; returns (table_name, destination,
    row_count) counted from the exported files.

    Each snapshot is a new folder ``<destination>/<table>/<run>``; ``latest_snapshot`` reads the
    last one. The tables are computed into the work folder first, so one that fails leaves the
    previous snapshots as they were. All but the first destination get copies of the first one.
    """
    labels, run = list(destinations), _run_name()
    work = new_run_folder(spark, "snapshot")
    source = {name: written(df, f"{work}/{name}") for name, df in tables.items()}
    counts = []
    for label in labels:
        copies = {name: written(df, f"{destinations[label]}/{name}/{run}")
                  for name, df in source.items()}
        counts += [df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(label).alias("destination"), "row_count")
            for name, df in copies.items()]
        source = copies if label == labels[0] else source
    return reduce(DataFrame.unionByName, counts)


def latest_snapshot(spark: SparkSession, destination: str, name: str) -> DataFrame:
    """The last finished snapshot of a table in a destination folder."""
    return spark.read.parquet(finished_folders(spark, f"{destination}/{name}/*")[-1])


def table_snapshot_export(spark: SparkSession, folder: str,
                          destinations: dict[str, str] | None = None) -> DataFrame:
    """Snapshot the state, history and project tables to a primary and a copy folder."""
    if destinations is None:
        run = new_run_folder(spark, "table_snapshot_export")
        destinations = {"primary": f"{run}/primary", "copy": f"{run}/copy"}
    tables = {name: read_table(spark, folder, name) for name in SNAPSHOT_TABLES}
    return snapshot_tables(spark, tables, destinations)


TABLE_SNAPSHOT_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{d}' AS destination, count(*) AS row_count FROM {t}"
    for t in SNAPSHOT_TABLES for d in ("primary", "copy"))


def _run_name() -> str:
    """A folder name that sorts by time."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f-") + uuid.uuid4().hex[:8]


def latest_manifest(spark: SparkSession, destination: str) -> DataFrame:
    """What the newest finished backup in ``destination`` holds, and in which run's folder.

    One row per database and table with the rows' number and digest. Empty before the first
    backup.
    """
    paths = finished_folders(spark, f"{destination}/*/manifest")
    if not paths:
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).parquet(paths[-1])


def content_digests(tables: dict[str, DataFrame]) -> DataFrame:
    """Number and digest of every database's rows in every table, in whatever order they lie."""
    def digest(rows):
        values = [v for c in sorted(rows.columns) for v in (F.isnull(c), F.col(c))]
        sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
        return F.concat_ws(":", *sums)

    return reduce(DataFrame.unionByName, [
        rows.groupBy(*DATABASE).agg(digest(rows).alias("digest"), F.count("*").alias("row_count"))
        .withColumn("table_name", F.lit(name)) for name, rows in tables.items()])


def back_up(spark: SparkSession, tables: dict[str, DataFrame],
            destinations: list[str]) -> DataFrame:
    """Back up the rows that every database has in ``tables``, but only what has changed.

    Each run adds a folder below every destination with the contents that differ from the
    newest backup, and a manifest of all contents that says in which run's folder they lie. The
    manifest is written last, so a run that fails leaves the backup before it in force. All but
    the first destination get copies of what was written there. ``tempdb`` is left out. If the
    destinations do not hold the same newest backup, everything is written anew.

    Returns per server, database and table the ``status`` (changed or unchanged), ``row_count``
    and the number of rows that this run wrote. Databases that are gone are listed with no rows.
    """
    run = _run_name()
    manifests = [latest_manifest(spark, d) for d in destinations]
    last = {tuple(m.select(F.max("run"), F.count("*"), F.sum("row_count")).first())
            for m in manifests}
    before = manifests[0] if len(last) == 1 else manifests[0].limit(0)
    key = [*DATABASE, "table_name"]
    tables = {name: rows.where(F.lower(F.rtrim("database_name")) != "tempdb")
              for name, rows in tables.items()}
    now = content_digests(tables)
    stored = before.select(*key, F.col("digest").alias("_digest"), F.col("run").alias("_run"))
    listed = (now.select(*DATABASE).union(before.select(*DATABASE)).distinct()
              .withColumn("table_name", F.explode(F.array(*map(F.lit, tables)))))
    changed = ~F.col("digest").eqNullSafe(F.col("_digest"))
    plan = written(
        listed.join(now, key, "left").join(stored, key, "left").select(
            *key, F.when(changed, "changed").otherwise("unchanged").alias("status"), "digest",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.when(F.col("digest").isNull(), None).when(changed, run).otherwise(F.col("_run"))
            .alias("run")), new_run_folder(spark, "backup-plan"))
    new = plan.where(F.col("run") == run)
    names = [r[0] for r in new.select("table_name").distinct().collect()]
    for name in names:
        wanted = new.where(F.col("table_name") == name).select(*DATABASE)
        # databases lie together, so that restoring one reads little else
        (tables[name].join(wanted, DATABASE, "left_semi").repartitionByRange(*DATABASE)
         .sortWithinPartitions(*DATABASE).write.parquet(f"{destinations[0]}/{run}/{name}"))
        for copy in destinations[1:]:
            spark.read.schema(tables[name].schema).parquet(
                f"{destinations[0]}/{run}/{name}").write.parquet(f"{copy}/{run}/{name}")
    if not plan.where("status = 'changed'").isEmpty():
        for destination in destinations:
            plan.select(MANIFEST.names).write.parquet(f"{destination}/{run}/manifest")
    return plan.select(*key, "status", "row_count",
                       F.when(F.col("run") == run, F.col("row_count")).otherwise(0)
                       .alias("rows_written"))


def restored(spark: SparkSession, destination: str, table: str, schema,
             databases: DataFrame | None = None) -> DataFrame:
    """The rows of ``table`` in the newest backup: of the (server, database) pairs given in
    ``databases``, or of all."""
    held = latest_manifest(spark, destination).where((F.col("table_name") == table)
                                                     & F.col("run").isNotNull())
    if databases is not None:
        held = held.join(databases.select(*DATABASE).distinct(), DATABASE, "left_semi")
    runs = [r[0] for r in held.select("run").distinct().collect()]
    return reduce(DataFrame.unionByName, [
        spark.read.schema(schema).parquet(f"{destination}/{run}/{table}").join(
            held.where(F.col("run") == run), DATABASE, "left_semi") for run in runs],
        spark.createDataFrame([], schema))


def database_tables(store: TableStore) -> dict[str, DataFrame]:
    """Everything a refreshed store holds about databases: their state and whole history."""
    return {STORED[name][0]: whole_history(store, name) if name in HISTORY_KEYS
            else store.read(name) for name in STATE_AND_HISTORY}


def database_backup(spark: SparkSession, folder: str,
                    destinations: list[str] | None = None) -> DataFrame:
    """Back up every database of the extract except tempdb to a folder and a copy.

    A database's backup holds its row of the extract and all that is stored about its tables
    and columns, their history included.
    """
    run = new_run_folder(spark, "database_backup")
    extract = read_table(spark, folder, "cat_databases").withColumnRenamed(
        "name", "database_name").distinct()
    listed = extract.select(*DATABASE).distinct()
    stored = {table: read_table(spark, folder, table).join(listed, DATABASE, "left_semi")
              for table in (STORED[name][0] for name in STATE_AND_HISTORY)}
    return back_up(spark, {"cat_databases": extract, **stored},
                   destinations or [f"{run}/backup", f"{run}/copy"])


def incremental_backup(spark: SparkSession, folder: str, destinations: list[str] | None = None,
                       store: TableStore | None = None, as_of: str = REFRESH_DAY) -> DataFrame:
    """Back up the stored catalog, refresh it, and back up again what the refresh changed.

    Returns for every database and table whether its rows changed, and how many it has.
    """
    run = new_run_folder(spark, "incremental_backup")
    store = store or TableStore(spark, f"{run}/tables")
    destinations = destinations or [f"{run}/backup", f"{run}/copy"]
    seed_store(store, folder)
    back_up(spark, database_tables(store), destinations)
    run_refresh(spark, read_extracts(spark, folder), store, as_of)
    return back_up(spark, database_tables(store), destinations).drop("rows_written")
