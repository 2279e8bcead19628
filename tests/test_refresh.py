import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import refresh, state
from cairn.plans.history import merge_column_history
from cairn.operators import history as hist
from cairn.sources.store import TableStore
from cairn.sources.tables import COLUMN_KEY
from conftest import data_dir
from oracle import assert_same


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def stored_rows(store, name):
    return (refresh.whole_history if name in refresh.HISTORY_KEYS else TableStore.read)(store, name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_state_and_history(spark, scale, tmp_path):
    folder = data_dir(scale)
    assert_same(refresh.metadata_refresh(spark, folder), folder, state.COLUMN_MERGE_SYNC_SQL)
    store = TableStore(spark, str(tmp_path / "store"))
    refresh.seed_store(store, folder)
    counts = {(r[0], r[1]): r[2] for r in
              refresh.run_refresh(spark, refresh.read_extracts(spark, folder), store,
                                  refresh.REFRESH_DAY).collect()}
    merge = {r[0]: r[1] for r in state.column_merge_counts(spark, folder).collect()}
    for action in ("insert", "update", "delete"):
        assert counts[("merge_columns", action)] == merge[action]
    # history = expiry (against the new state) of the versioned merge
    expected = hist.expire_missing(
        merge_column_history(spark.read.parquet(f"{folder}/column_history.parquet"),
                             state.column_inventory(spark, folder), refresh.REFRESH_DAY),
        store.read("dim_column"), COLUMN_KEY, refresh.REFRESH_DAY)
    got = refresh.whole_history(store, "dim_column_history")
    drop_sk = [c for c in got.columns if c != "column_sk"]
    assert same_rows(got.select(drop_sk), expected.select(drop_sk))
    assert got.select("column_sk").distinct().count() == got.count()


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory):
    folder = data_dir("sf0.001")
    once = TableStore(spark, str(tmp_path_factory.mktemp("once")))
    refresh.seed_store(once, folder)
    refresh.run_refresh(spark, refresh.read_extracts(spark, folder), once, refresh.REFRESH_DAY)
    return once


@pytest.mark.parametrize("stop_after", refresh.STEPS)
def test_restart_after_stop_converges(spark, uninterrupted, stop_after, tmp_path):
    folder = data_dir("sf0.001")
    extracts = refresh.read_extracts(spark, folder)
    once = uninterrupted
    twice = TableStore(spark, str(tmp_path / "twice"))
    refresh.seed_store(twice, folder)
    refresh.run_refresh(spark, extracts, twice, refresh.REFRESH_DAY, stop_after=stop_after)
    refresh.run_refresh(spark, extracts, twice, refresh.REFRESH_DAY)
    for name in ["dim_server", "dim_database", "dim_table", "dim_column"]:
        assert same_rows(once.read(name), twice.read(name)), name
    for name in ["dim_table_history", "dim_column_history"]:
        a, b = refresh.whole_history(once, name), refresh.whole_history(twice, name)
        cols = [c for c in a.columns if not c.endswith("_sk")]
        assert same_rows(a.select(cols), b.select(cols)), name


def test_rerun_counts_are_zero(spark):
    rows = refresh.metadata_refresh_rerun(spark, data_dir("odd")).collect()
    assert rows and all(r["row_count"] == 0 for r in rows)
    assert {r["step"] for r in rows} == set(refresh.STEPS) - {"stage"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restored_server_is_as_before(spark, uninterrupted, scale, tmp_path):
    folder = data_dir(scale)
    store = TableStore(spark, str(tmp_path))
    assert_same(refresh.server_restore(spark, folder, store=store), folder,
                refresh.SERVER_RESTORE_SQL)
    mine = "server_name = 'dbsrv-hub'"
    for name in refresh.STATE_AND_HISTORY:
        before = spark.read.parquet(f"{folder}/{refresh.STORED[name][0]}.parquet")
        now = stored_rows(store, name)
        assert same_rows(now.where(mine), before.where(mine)), name
        if scale == "sf0.001":
            cols = [c for c in now.columns if not c.endswith("_sk")]
            assert same_rows(now.where(f"NOT {mine}").select(cols),
                             stored_rows(uninterrupted, name).where(f"NOT {mine}").select(cols)), name


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_retired_databases(spark, scale, tmp_path):
    folder = data_dir(scale)
    store = TableStore(spark, str(tmp_path))
    report = refresh.retired_database_cleanup(spark, folder, store=store)
    assert_same(report, folder, refresh.RETIRED_DATABASE_CLEANUP_SQL)
    deleted = report.agg({"columns_deleted": "sum"}).first()[0]
    before = spark.read.parquet(f"{folder}/column_state.parquet").count()
    assert store.read("dim_column").count() == before - deleted
    again = refresh.remove_retired_databases(
        store, spark.read.parquet(f"{folder}/cat_databases.parquet"), refresh.REFRESH_DAY)
    assert again.count() == 0


def files_below(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def test_refresh_adds_to_closed_history(spark, uninterrupted):
    """The closed versions of before are read from the files they were in."""
    for name, (table, _) in refresh.STORED.items():
        if name in refresh.HISTORY_KEYS:
            first, *added = uninterrupted._head(name + refresh.CLOSED)["paths"]
            assert first == f"{data_dir('sf0.001')}/{table}.parquet"
            closed = spark.read.parquet(*added)
            assert not closed.isEmpty() and closed.where("row_expiration_date <> DATE '2026-01-02'").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivery_of_some_servers(spark, scale, tmp_path):
    folder, root = data_dir(scale), str(tmp_path / "fleet")
    refresh.store_by_server(spark, folder, root)
    extracts = refresh.read_extracts(spark, folder)
    names = [r[0] for r in extracts["cat_databases"].select("server_name").distinct().collect()]
    mine = F.col("server_name").isin(sorted(names)[::2])
    delivery = {name: rows.where(mine) for name, rows in extracts.items()}
    before = files_below(root)
    fleet = refresh.refresh_delivery(spark, root, delivery, refresh.REFRESH_DAY)
    after = files_below(root)
    assert before and all(after.get(f) == before[f] for f in before)
    new = [f for f in after if f not in before and "server_name=" in f]
    assert new and all(any(f"server_name={n}/" in f for n in sorted(names)[::2]) for f in new)
    whole = TableStore(spark, str(tmp_path / "whole"))
    refresh.seed_store(whole, folder)
    refresh.run_refresh(spark, extracts, whole, refresh.REFRESH_DAY)
    for name, (table, _) in refresh.STORED.items():
        history = name in refresh.HISTORY_KEYS
        got = refresh.whole_history(fleet, name) if history else fleet.read(name)
        cols = [c for c in got.columns if not c.endswith("_sk")]
        stored = spark.read.parquet(f"{folder}/{table}.parquet")
        assert same_rows(got.where(~mine), stored.where(~mine)), name
        assert same_rows(got.where(mine).select(cols),
                         stored_rows(whole, name).where(mine).select(cols)), name
        if history:
            assert got.select(refresh.HISTORY_KEYS[name]).distinct().count() == got.count()
    again = refresh.refresh_delivery(spark, root, delivery, "2026-01-03")
    assert same_rows(again.read("dim_column"), fleet.read("dim_column"))
    assert whole_rows(again) == whole_rows(fleet)


def whole_rows(tables):
    return sorted(map(str, refresh.whole_history(tables, "dim_column_history").collect()))


def test_server_that_loses_all_its_tables(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path / "fleet")
    refresh.store_by_server(spark, folder, root)
    extracts = refresh.read_extracts(spark, folder)
    server = extracts["cat_databases"].agg(F.min("server_name")).first()[0]
    delivery = {name: rows.where(F.col("server_name") == server if name == "cat_databases"
                                 else F.lit(False)) for name, rows in extracts.items()}
    listed = delivery["cat_databases"].select("name").distinct()
    fleet = refresh.refresh_delivery(spark, root, delivery, refresh.REFRESH_DAY)
    left = fleet.read("dim_table").where(F.col("server_name") == server)
    assert left.join(listed, left["database_name"] == listed["name"]).isEmpty()
    assert not fleet.read("dim_table").isEmpty()
