import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cairn.operators import logs as ops
from cairn.plans import load, logs
from cairn.sources.store import TableStore
from conftest import data_dir
from oracle import assert_same, duck

CASES = [
    (logs.log_retention_purge, logs.LOG_RETENTION_PURGE_SQL),
    (logs.log_retention_summary, logs.LOG_RETENTION_SUMMARY_SQL),
    (logs.log_cleanup, logs.LOG_CLEANUP_SQL),
    (logs.log_partition_purge, logs.LOG_PARTITION_PURGE_SQL),
    (logs.expired_log_days, logs.EXPIRED_LOG_DAYS_SQL),
    (logs.execution_summary, logs.EXECUTION_SUMMARY_SQL),
    (logs.project_failure_rates, logs.PROJECT_FAILURE_RATES_SQL),
    (logs.concurrent_run_violations, logs.CONCURRENT_RUN_VIOLATIONS_SQL),
    (logs.run_duration_anomalies, logs.RUN_DURATION_ANOMALIES_SQL),
    (logs.log_quarantine, logs.LOG_QUARANTINE_SQL),
    (logs.top_error_messages, logs.TOP_ERROR_MESSAGES_SQL),
    (logs.log_volume_by_day, logs.LOG_VOLUME_BY_DAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same(query(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_duration_quantiles_within_rank_tolerance(spark, scale):
    folder = data_dir(scale)
    _, rows = duck(folder, "SELECT DISTINCT log_id, project_name, duration_ms FROM run_log "
                           "WHERE duration_ms IS NOT NULL")
    by_project = pd.DataFrame(rows, columns=["log_id", "project_name", "d"]).groupby(
        "project_name")["d"]
    got = {r["project_name"]: r for r in logs.duration_quantiles(spark, folder).collect()}
    assert set(got) == set(by_project.groups)
    for name, values in by_project:
        ordered = sorted(values)
        n = len(ordered)
        assert got[name]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            centre, slack = math.ceil(q * n), math.ceil(0.01 * n)
            allowed = {ordered[i - 1] for i in range(max(1, centre - slack),
                                                     min(n, centre + slack) + 1)}
            assert got[name][col] in allowed, (name, q, got[name][col])


def test_overlap_counts_brute_force(spark):
    from cairn.operators.logs import overlapping_executions
    import datetime as dt
    base = dt.datetime(2025, 7, 1)
    spans = [(1, 0, 10), (2, 5, 6), (3, 10, 12), (4, 13, 14), (5, 13, 13), (6, 20, 30),
             (7, 0, 100)]
    rows = [(i, "Catalog Refresh" if i != 7 else "catalog refresh weekly",
             base + dt.timedelta(hours=a), base + dt.timedelta(hours=b)) for i, a, b in spans]
    rows.append((8, "Other", base, base + dt.timedelta(hours=100)))
    df = spark.createDataFrame(rows, "execution_id long, project_name string, "
                                     "first_at timestamp_ntz, last_at timestamp_ntz")
    got = {r[0]: r[2] for r in overlapping_executions(df, "Catalog Refresh").collect()}
    fam = [r for r in rows if r[1].lower().startswith("catalog refresh")]
    want = {}
    for a in fam:
        n = sum(1 for b in fam if b[0] != a[0] and a[2] <= b[3] and b[2] <= a[3])
        if n:
            want[a[0]] = n
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_written_beside_the_results(spark, scale, tmp_path):
    folder = data_dir(scale)
    store = TableStore(spark, str(tmp_path))
    logs.log_cleanup(spark, folder, store=store)
    assert_same(store.read("cleanup_report"), folder, f"""
        SELECT log_database, sum(purged)::BIGINT AS purged, sum(kept)::BIGINT AS kept
        FROM ({logs.LOG_RETENTION_SUMMARY_SQL}) GROUP BY log_database""")
    logs.log_quarantine(spark, folder, store=store)
    clean = store.read("run_log_clean")
    assert_same(clean.select("log_id"), folder, f"""
        SELECT DISTINCT log_id FROM run_log WHERE log_id NOT IN (
            SELECT log_id FROM ({logs.LOG_QUARANTINE_SQL}) WHERE reason <> 'repeated')""")
    assert clean.exceptAll(spark.read.parquet(f"{folder}/run_log.parquet")).isEmpty()
    load.load_catalog_snapshot(spark, folder, store)
    for view in load.CATALOG_SCHEMAS:
        assert_same(store.read(f"stg_{view}"), folder,
                    f"SELECT DISTINCT * FROM {view} WHERE {load._keys_ok(view)}")
        held = store.read(f"quarantine_{view}").select(
            F.from_json("row", load.CATALOG_SCHEMAS[view]).alias("row")).select("row.*")
        assert_same(held, folder, f"SELECT * FROM {view} WHERE NOT ({load._keys_ok(view)})")


def test_purge_by_day_reads_no_expired_day(spark, tmp_path):
    rows = [(1, "a", dt.datetime(2025, 1, 1, 9), " Error"),
            (2, "a", dt.datetime(2025, 1, 8, 9), "error"),
            (3, "a", dt.datetime(2025, 1, 8, 15), "error"),
            (4, "a", dt.datetime(2025, 1, 9), "ERROR"),
            (5, "b", dt.datetime(2025, 1, 1), "error"), (6, "a", None, "error"),
            (7, "a", dt.datetime(2025, 1, 1), None), (8, "a", dt.datetime(2025, 1, 1), " "),
            (8, "a", dt.datetime(2025, 1, 9), "error")]
    log = spark.createDataFrame(
        rows, "log_id long, log_database string, logged_at timestamp_ntz, category string")
    policy = spark.createDataFrame([("a", "error", 2), ("a", "error", 9), ("a", "", 2)],
                                   "log_database string, category string, retention_days int")
    as_of = "2025-01-10 12:00:00"
    stored = ops.store_by_day(log, str(tmp_path / "log"))
    actions = {(r["log_database"], r["category"], str(r["day"])): (r["action"], r["n_rows"])
               for r in ops.stored_days(stored, policy, as_of).collect()}
    assert actions["a", "error", "2025-01-01"] == ("remove", 1)
    assert actions["a", "error", "2025-01-08"] == ("trim", 2)
    assert actions["a", "error", "2025-01-09"] == ("keep", 2)
    assert actions["b", "error", "2025-01-01"] == ("keep", 1)
    expired = tmp_path / "log/stored_database=a/stored_category=error/stored_day=2025-01-01"
    for file in expired.glob("*.parquet"):
        file.write_bytes(b"deliberately unreadable for this test")
    kept = ops.retained_by_day(stored, policy, as_of)
    assert kept.columns == log.columns
    assert sorted(r["log_id"] for r in kept.collect()) == [3, 4, 5, 6, 7, 8]
