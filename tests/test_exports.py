import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairn.plans import backup, load
from cairn.sources.store import TableStore
from conftest import data_dir
from oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalog_snapshot_load(spark, scale):
    folder = data_dir(scale)
    assert_same(load.catalog_snapshot_load(spark, folder), folder, load.CATALOG_SNAPSHOT_LOAD_SQL)


def test_catalog_snapshot_load_rejects_a_changed_type(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in load.CATALOG_SCHEMAS:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "cat_columns":
            df = df.withColumn("ordinal_position", F.col("ordinal_position").cast("string"))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="ordinal_position"):
        load.catalog_snapshot_load(spark, str(tmp_path))


def test_table_snapshot_export_twice(spark, tmp_path):
    folder = data_dir("odd")
    dest = {"primary": str(tmp_path / "primary"), "copy": str(tmp_path / "copy")}
    first = backup.table_snapshot_export(spark, folder, dest).collect()
    assert_same(backup.table_snapshot_export(spark, folder, dest), folder,
                backup.TABLE_SNAPSHOT_EXPORT_SQL)
    assert sorted(first) == sorted(backup.table_snapshot_export(spark, folder, dest).collect())


def test_failed_snapshot_leaves_the_last_one(spark, tmp_path):
    dest = {"primary": str(tmp_path / "primary"), "copy": str(tmp_path / "copy")}
    good, bad = spark.range(5), spark.range(3).select(F.raise_error(F.lit("made-up failure")))
    backup.snapshot_tables(spark, {"a": good, "b": good}, dest).collect()
    with pytest.raises(Exception, match="made-up failure"):
        backup.snapshot_tables(spark, {"a": spark.range(9), "b": bad}, dest)
    sizes = lambda: [backup.latest_snapshot(spark, path, name).count()
                     for path in dest.values() for name in "ab"]
    assert sizes() == [5, 5, 5, 5]
    before = set(tmp_path.rglob("*.parquet"))
    backup.snapshot_tables(spark, {"a": spark.range(9), "b": good}, dest)
    assert sizes() == [9, 5, 9, 5]
    assert before < set(tmp_path.rglob("*.parquet"))  # earlier snapshots are not deleted


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def of_databases(rows, databases):
    return rows.join(databases.distinct(), backup.DATABASE, "left_semi").select(rows.columns)


def test_database_backup_holds_all_of_a_database(spark, tmp_path):
    folder = data_dir("odd")
    places = [str(tmp_path / "backup"), str(tmp_path / "copy")]
    rows = backup.database_backup(spark, folder, places).collect()
    assert rows and all(r["database_name"].lower() != "tempdb" for r in rows)
    assert all(r["status"] == "changed" and r["rows_written"] == r["row_count"]
               for r in rows if r["row_count"])
    listed = spark.read.parquet(f"{folder}/cat_databases.parquet").where(
        "lower(name) <> 'tempdb'").select("server_name", F.col("name").alias("database_name"))
    for table in ("table_state", "column_state", "column_history"):
        stored = spark.read.parquet(f"{folder}/{table}.parquet")
        want = of_databases(stored, listed)
        for place in places:
            assert same_rows(backup.restored(spark, place, table, stored.schema), want)
    one = listed.limit(1)
    stored = spark.read.parquet(f"{folder}/column_state.parquet")
    assert same_rows(backup.restored(spark, places[1], "column_state", stored.schema, one),
                     of_databases(stored, one))


def test_backup_writes_only_what_changed(spark, tmp_path):
    """Made-up databases, among them names that look like numbers or hold spaces."""
    kind = "server_name string, database_name string, a string, b string"
    places = [str(tmp_path / "b"), str(tmp_path / "c")]
    before = [("s 1", "007", "x", None), ("s 1", "TempDB", "x", "y"), ("s 1", "sales db", "1", "2"),
              ("s 1", "sales db", "3", "4"), ("s2", "gone", "1", "1")]
    after = [("s 1", "sales db", "3", "4"), ("s 1", "007", None, "x"), ("s 1", "sales db", "1", "2"),
             ("s2", "7", "1", "1")]
    run = lambda rows: {(r["database_name"], r["status"], r["row_count"], r["rows_written"])
                        for r in backup.back_up(spark, {"t": spark.createDataFrame(rows, kind)},
                                                places).collect()}
    assert run(before) == {("007", "changed", 1, 1), ("sales db", "changed", 2, 2),
                           ("gone", "changed", 1, 1)}
    assert run(after) == {("007", "changed", 1, 1), ("sales db", "unchanged", 2, 0),
                          ("gone", "changed", 0, 0), ("7", "changed", 1, 1)}
    for place in places:
        got = backup.restored(spark, place, "t", spark.createDataFrame([], kind).schema)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(after, key=str)
    files = sorted(f for _, _, fs in os.walk(tmp_path) for f in fs)
    assert run(after) == {("007", "unchanged", 1, 0), ("sales db", "unchanged", 2, 0),
                          ("gone", "unchanged", 0, 0), ("7", "unchanged", 1, 0)}
    assert files == sorted(f for _, _, fs in os.walk(tmp_path) for f in fs)


@pytest.mark.parametrize("scale", ["odd"])
def test_incremental_backup(spark, scale, tmp_path):
    folder = data_dir(scale)
    places = [str(tmp_path / "backup"), str(tmp_path / "copy")]
    store = TableStore(spark, str(tmp_path / "tables"))
    report = backup.incremental_backup(spark, folder, places, store).collect()
    assert {r["status"] for r in report} == {"changed", "unchanged"}
    now = backup.database_tables(store)
    for table, rows in now.items():
        before = spark.read.parquet(f"{folder}/{table}.parquet")
        held = lambda df: {k: Counter(v) for k, v in grouped(df).items()}
        old, new = held(before), held(rows)
        want = {(*k, "unchanged" if old.get(k) == new.get(k) else "changed",
                 sum(new.get(k, {}).values())) for k in old.keys() | new.keys()}
        got = {(r["server_name"], r["database_name"], r["status"], r["row_count"])
               for r in report if r["table_name"] == table}
        assert want <= got and all(r[3] == 0 and r[2] == "unchanged" for r in got - want)
        for place in places:
            back = backup.restored(spark, place, table, rows.schema)
            assert same_rows(back, rows.where("lower(rtrim(database_name)) <> 'tempdb'"))


def grouped(df):
    found = {}
    for row in df.where("lower(rtrim(database_name)) <> 'tempdb'").collect():
        found.setdefault((row["server_name"], row["database_name"]), []).append(row)
    return found
