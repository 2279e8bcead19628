import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairn.operators import history as ops
from cairn.plans import history
from cairn.sources.store import TableStore
from cairn.sources.tables import COLUMN_HISTORY_SCHEMA, COLUMN_KEY, TABLE_KEY
from conftest import data_dir
from oracle import assert_same

CASES = [
    (history.column_expire_missing, history.COLUMN_EXPIRE_MISSING_SQL),
    (history.surrogate_keys, history.SURROGATE_KEYS_SQL),
    (history.history_as_of, history.HISTORY_AS_OF_SQL),
    (history.history_integrity_check, history.HISTORY_INTEGRITY_CHECK_SQL),
    (history.state_history_reconcile, history.STATE_HISTORY_RECONCILE_SQL),
    (history.history_repair, history.HISTORY_REPAIR_SQL),
    (history.column_churn_by_month, history.COLUMN_CHURN_BY_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same(query(spark, folder), folder, sql)


def test_repaired_histories_have_no_problems(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    history.history_repair(spark, data_dir("odd"), store=store)
    for name, keys, sk in (("column_history", COLUMN_KEY, "column_sk"),
                           ("table_history", TABLE_KEY, "table_sk")):
        fixed = store.read(name)
        assert fixed.count() == spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").count()
        assert ops.integrity_problems(fixed, keys).isEmpty()
        again = ops.repaired(fixed, keys, sk, "2030-01-01")
        assert again.exceptAll(fixed).isEmpty()


OPEN = dt.date(9999, 12, 31)
D0, AS_OF = dt.date(2024, 1, 1), dt.date(2026, 1, 2)


def hist_row(sk, name, dtype="int", pos=1, pk="N", eff=D0, exp=OPEN, cur="Y", schema="dbo"):
    return (sk, "srv", "db", schema, "t", name, pos, "YES", dtype, None, pk, cur, eff, exp,
            eff, eff if exp == OPEN else exp)


def staged(spark, rows):
    return spark.createDataFrame(
        [("srv", "db", "dbo", "t", n, pos, "YES", dtype, None, pk) for n, dtype, pos, pk in rows],
        "server_name string, database_name string, table_schema string, table_name string, "
        "column_name string, ordinal_position int, is_nullable string, data_type string, "
        "char_max_length int, primary_key string")


def by_name(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["column_name"], []).append(r.asDict())
    return out


def test_scd_merge_rules(spark):
    hist = spark.createDataFrame([
        hist_row(1, "tracked"),             # data type changes: close and open
        hist_row(2, "moved"),               # position changes: overwrite in place
        hist_row(3, "same"),                # nothing changes
        hist_row(4, "back", exp=dt.date(2025, 1, 1), cur="N"),  # only a closed version
        hist_row(5, "absent"),              # not in the extract: untouched
        hist_row(6, "nullkey", schema=None),  # a NULL key part never matches
    ], COLUMN_HISTORY_SCHEMA)
    src = staged(spark, [("tracked", "bigint", 1, "N"), ("moved", "int", 7, "Y"),
                         ("same", "int", 1, "N"), ("back", "int", 1, "N"),
                         ("fresh", "int", 2, "N")])
    out = by_name(ops.scd_merge(hist, src, COLUMN_KEY, history.TRACKED, history.OVERWRITTEN,
                                "2026-01-02", "column_sk"))
    t = sorted(out["tracked"], key=lambda r: r["column_sk"])
    assert len(t) == 2
    assert t[0]["row_expiration_date"] == AS_OF and t[0]["row_is_current"] == "N"
    assert t[0]["row_update_date"] == AS_OF and t[0]["data_type"] == "int"
    assert t[1]["data_type"] == "bigint" and t[1]["row_expiration_date"] == OPEN
    assert t[1]["row_effective_date"] == AS_OF and t[1]["column_sk"] > 6
    (m,) = out["moved"]
    assert m["ordinal_position"] == 7 and m["primary_key"] == "Y"
    assert m["row_update_date"] == AS_OF and m["column_sk"] == 2
    (s,) = out["same"]
    assert s["row_update_date"] == D0
    b = sorted(out["back"], key=lambda r: r["column_sk"])
    assert len(b) == 2 and b[0]["row_expiration_date"] == dt.date(2025, 1, 1)
    assert b[1]["row_expiration_date"] == OPEN
    assert len(out["fresh"]) == 1 and out["fresh"][0]["row_is_current"] == "Y"
    assert out["absent"][0]["row_expiration_date"] == OPEN
    assert len(out["nullkey"]) == 1
    sks = [r["column_sk"] for rows in out.values() for r in rows]
    assert len(sks) == len(set(sks))


def test_scd_merge_rejects_duplicate_keys(spark):
    hist = spark.createDataFrame([hist_row(1, "a")], COLUMN_HISTORY_SCHEMA)
    src = staged(spark, [("a", "int", 1, "N"), ("a", "bigint", 1, "N")])
    with pytest.raises(Exception, match="share the key"):
        ops.scd_merge(hist, src, COLUMN_KEY, history.TRACKED, history.OVERWRITTEN,
                      "2026-01-02", "column_sk").collect()


@pytest.mark.parametrize("ignoring_case", [[], COLUMN_KEY[1:]])
def test_scd_merge_shuffles_its_rows_once(spark, ignoring_case, tmp_path):
    spark.createDataFrame([hist_row(1, "a")], COLUMN_HISTORY_SCHEMA).write.parquet(
        f"{tmp_path}/history")
    staged(spark, [("a", "int", 1, "N")]).write.parquet(f"{tmp_path}/staged")
    hist, src = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("history", "staged"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for large tables
    try:
        plan = ops.scd_merge(hist, src, COLUMN_KEY, history.TRACKED, history.OVERWRITTEN,
                             "2026-01-02", "column_sk", current=src,
                             ignoring_case=ignoring_case)
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert text.count("Exchange hashpartitioning") == 1


def test_scd_merge_leaves_names_of_several_spellings(spark):
    hist = spark.createDataFrame([hist_row(1, "Id"), hist_row(2, "ID"), hist_row(3, "Name")],
                                 COLUMN_HISTORY_SCHEMA)
    src = staged(spark, [("id", "bigint", 1, "N"), ("NAME ", "bigint", 1, "N")])
    out = by_name(ops.scd_merge(hist, src, COLUMN_KEY, history.TRACKED, history.OVERWRITTEN,
                                "2026-01-02", "column_sk", ignoring_case=COLUMN_KEY[1:]))
    assert {name: [r["row_expiration_date"] for r in rows] for name, rows in out.items()
            if name != "Name"} == {"Id": [OPEN], "ID": [OPEN]}
    assert sorted(r["data_type"] for r in out["Name"]) == ["bigint", "int"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_column_scd_merge_properties(spark, scale):
    folder = data_dir(scale)
    before = spark.read.parquet(f"{folder}/column_history.parquet")
    after = history.column_scd_merge(spark, folder)
    n_before = before.count()
    assert after.count() >= n_before
    assert after.select("column_sk").distinct().count() == after.count()
    # closed versions before the run are returned unchanged
    closed = before.filter(F.col("row_expiration_date") != F.lit(OPEN))
    assert closed.subtract(after).count() == 0
    # each extracted key has exactly one version opened or kept open that matches it
    again = ops.scd_merge(after, history.column_inventory(spark, folder), COLUMN_KEY,
                          history.TRACKED, history.OVERWRITTEN, "2026-01-02", "column_sk")
    assert again.subtract(after).count() == 0 and after.subtract(again).count() == 0
