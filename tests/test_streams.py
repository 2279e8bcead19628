"""Streams over split copies of the tables: several micro-batches, then a restart."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cairn.plans import history as history_plans
from cairn.plans import streams
from cairn.sources.tables import COLUMN_KEY
from cairn.streaming.tables import FoldedTable, upsert_batches
from conftest import data_dir
from oracle import assert_same, duck
from cairn.plans import logs


def split_table(folder, name, target, parts, sort_by=None):
    """Write the table as ``parts`` files under ``target``; returns the file paths."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged_run(spark, tmp_path, query, folder, name, sort_by=None):
    """Run ``query`` over the first half of the files, then restart it on all of them."""
    source = tmp_path / "source"
    hold = tmp_path / "hold"
    paths = split_table(folder, name, str(hold), 4, sort_by)
    os.makedirs(source)
    for p in paths[:2]:
        os.rename(p, source / os.path.basename(p))
    run = str(tmp_path / "run")
    query(spark, folder, run=run, source=str(source), files_per_batch=1)
    for p in paths[2:]:
        os.rename(p, source / os.path.basename(p))
    return query(spark, folder, run=run, source=str(source), files_per_batch=1)


@pytest.mark.parametrize("scale", ["odd"])
def test_log_dedup_stream(spark, tmp_path, scale):
    folder = data_dir(scale)
    out = staged_run(spark, tmp_path, streams.log_dedup_stream, folder, "run_log")
    assert_same(out, folder, logs.LOG_DEDUP_SQL)


def test_log_hourly_counts_stream(spark, tmp_path):
    folder = data_dir("odd")
    out = staged_run(spark, tmp_path, streams.log_hourly_counts_stream, folder, "run_log")
    assert_same(out, folder, logs.LOG_HOURLY_COUNTS_SQL)


def test_execution_summary_stream(spark, tmp_path):
    folder = data_dir("odd")
    out = staged_run(spark, tmp_path, streams.execution_summary_stream, folder, "run_log")
    assert_same(out, folder, logs.EXECUTION_SUMMARY_SQL)


def part_files(folder):
    return {os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs
            if f.endswith(".parquet")}


def test_upserts_leave_untouched_parts_alone(spark, tmp_path):
    folder, kind = str(tmp_path / "counts"), "hour_start timestamp_ntz, n int"
    schema = spark.createDataFrame([], kind).schema
    new_table = lambda: FoldedTable(spark, folder, schema, F.to_date("hour_start"))
    day = lambda d, n: (dt.datetime(2025, 7, d, 5), n)
    upsert = upsert_batches(new_table(), ["hour_start"])
    upsert(spark.createDataFrame([day(1, 1), day(2, 1), (None, 1)], kind), 0)
    before = part_files(folder)
    batch = spark.createDataFrame([day(2, 7), day(3, 7)], kind)
    for table in (new_table(), new_table()):  # a batch that is replayed changes nothing further
        upsert_batches(table, ["hour_start"])(batch, 1)
        assert {tuple(r) for r in table.read().collect()} == {
            day(1, 1), day(2, 7), day(3, 7), (None, 1)}
        assert before < part_files(folder)


def test_stop_before_a_batch_is_written(spark, tmp_path):
    """A write that has not finished doesn't count, and the replayed batch is applied once."""
    folder = str(tmp_path / "t")
    schema = spark.range(1).schema
    new_table = lambda: FoldedTable(spark, folder, schema, F.col("id") % 2)
    rows = lambda: sorted(r[0] for r in new_table().read().collect())
    add = lambda stored, batch: stored.unionByName(batch)
    new_table().fold(spark.range(4), 0, add)
    new_table().fold(spark.range(10, 14), 1, add)
    assert rows() == [0, 1, 2, 3, 10, 11, 12, 13]
    (last,) = tmp_path.glob("t/*=0000000002-*")
    (last / "_SUCCESS").unlink()  # as if the stream had stopped during the second batch
    assert rows() == [0, 1, 2, 3]
    for _ in range(2):
        new_table().fold(spark.range(10, 14), 1, add)
        assert rows() == [0, 1, 2, 3, 10, 11, 12, 13]


def test_catalog_history_stream_over_several_batches(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = staged_run(spark, tmp_path, streams.catalog_history_stream, folder, "cat_columns",
                     sort_by="server_name")
    merged = history_plans.column_scd_merge(spark, folder)
    # constraints of a server may come before its columns, so only types are compared
    cols = [*COLUMN_KEY, "data_type", "is_nullable", "char_max_length", "row_expiration_date"]
    latest = "row_expiration_date = DATE '9999-12-31'"
    a, b = (x.where(latest).select(cols).distinct() for x in (out, merged))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert out.select("column_sk").distinct().count() == out.count()


def test_catalog_history_stream_keeps_keys_unique(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = streams.catalog_history_stream(spark, folder, run=str(tmp_path / "run"))
    assert out.select("column_sk").distinct().count() == out.count()
    _, (n,) = duck(folder, "SELECT count(*) FROM column_history")
    assert out.count() >= n[0]


def test_catalog_history_stream_equals_one_merge(spark, tmp_path):
    folder = data_dir("sf0.001")
    streamed = streams.catalog_history_stream(spark, folder, run=str(tmp_path / "run"))
    merged = history_plans.column_scd_merge(spark, folder)
    cols = [c for c in merged.columns if c != "column_sk"]
    assert streamed.select(cols).exceptAll(merged.select(cols)).count() == 0
    assert merged.select(cols).exceptAll(streamed.select(cols)).count() == 0
