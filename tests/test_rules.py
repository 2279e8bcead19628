"""Merge, retention and inventory rules on small rows built here (all names made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairn.operators import catalog, logs, sync
from cairn.sources.tables import TABLE_STATE_SCHEMA

KEY = ["server_name", "database_name", "table_schema", "table_name"]
COMPARE = ["table_type", "has_identity", "has_primary_key"]
SRC = ("server_name string, database_name string, table_schema string, table_name string, "
       "table_type string, has_identity string, has_primary_key string")


def target(spark, rows):
    return spark.createDataFrame(rows, TABLE_STATE_SCHEMA)


def source(spark, rows):
    return spark.createDataFrame(rows, SRC)


def merged_rows(plan):
    return {tuple(r[:4]): r for r in sync.merged(plan).collect()}


def test_change_detection_ignores_nulls_unless_null_safe(spark):
    t = target(spark, [("s", "a", "dbo", "t1", "VIEW", None, "N", "Y")])
    s = source(spark, [("s", "a", "dbo", "t1", "VIEW", "Y", "N")])
    plain = sync.merge_plan(t, s, KEY, COMPARE, defaults={"enable_change_tracking": "N"})
    assert [r["action"] for r in plain.collect()] == ["unchanged"]
    safe = sync.merge_plan(t, s, KEY, COMPARE, null_safe=True)
    assert [r["action"] for r in safe.collect()] == ["update"]


def test_update_copies_nulls_and_keeps_target_only_columns(spark):
    t = target(spark, [("s", "a", "dbo", "t1", "VIEW", "Y", "N", "Y")])
    s = source(spark, [("s", "a", "dbo", "t1", "BASE TABLE", None, "N")])
    row = merged_rows(sync.merge_plan(t, s, KEY, COMPARE))[("s", "a", "dbo", "t1")]
    assert row["table_type"] == "BASE TABLE" and row["has_identity"] is None
    assert row["enable_change_tracking"] == "Y"


def test_empty_source_deletes_the_whole_scope_only(spark):
    t = target(spark, [("s", "a", "dbo", "t1", "VIEW", "N", "N", "N"),
                       ("s", "b", "dbo", "t2", "VIEW", "N", "N", "N")])
    s = spark.createDataFrame([], SRC)
    scope = spark.createDataFrame([("s", "a")], "server_name string, database_name string")
    out = merged_rows(sync.merge_plan(t, s, KEY, COMPARE, scope=scope))
    assert list(out) == [("s", "b", "dbo", "t2")]


def test_new_row_outside_scope_is_inserted_with_default(spark):
    t = target(spark, [])
    s = source(spark, [("s", "z", "dbo", "t9", "VIEW", "N", "N")])
    scope = spark.createDataFrame([("s", "a")], "server_name string, database_name string")
    out = merged_rows(sync.merge_plan(t, s, KEY, COMPARE, scope=scope,
                                      defaults={"enable_change_tracking": "N"}))
    assert out[("s", "z", "dbo", "t9")]["enable_change_tracking"] == "N"


def test_null_key_on_both_sides_is_one_delete_and_one_insert(spark):
    t = target(spark, [("s", "a", None, "t1", "VIEW", "N", "N", "N")])
    s = source(spark, [("s", "a", None, "t1", "VIEW", "N", "N")])
    scope = spark.createDataFrame([("s", "a")], "server_name string, database_name string")
    actions = sorted(r["action"] for r in
                     sync.merge_plan(t, s, KEY, COMPARE, scope=scope).collect())
    assert actions == ["delete", "insert"]


def test_duplicate_source_key_fails(spark):
    t = target(spark, [])
    s = source(spark, [("s", "a", "dbo", "t1", "VIEW", "N", "N"),
                       ("s", "a", "dbo", "t1", "BASE TABLE", "N", "N")])
    with pytest.raises(Exception, match="share the key"):
        sync.merge_plan(t, s, KEY, COMPARE).collect()


def test_merge_twice_changes_nothing(spark):
    t = target(spark, [("s", "a", "dbo", "t1", "VIEW", "N", "N", "N"),
                       ("s", "a", "dbo", "gone", "VIEW", "N", "N", "N")])
    s = source(spark, [("s", "a", "dbo", "t1", "BASE TABLE", "Y", "N"),
                       ("s", "a", "dbo", "new", "VIEW", "N", "N")])
    scope = spark.createDataFrame([("s", "a")], "server_name string, database_name string")
    once = sync.merged(sync.merge_plan(t, s, KEY, COMPARE, scope=scope,
                                       defaults={"enable_change_tracking": "N"}))
    again = sync.merge_plan(once, s, KEY, COMPARE, scope=scope)
    assert {r["action"] for r in again.collect()} == {"unchanged"}


def test_database_rows_are_inserted_never_updated(spark):
    state = spark.createDataFrame([("s", "a", dt.date(2020, 1, 1), "N", "N", "N")],
                                  "server_name string, database_name string, "
                                  "database_create_date date, change_tracking_enabled string, "
                                  "flag_1 string, flag_2 string")
    staged = spark.createDataFrame([("s", "a", dt.date(2020, 1, 1), "Y"),
                                    ("s", "b", dt.date(2021, 1, 1), "N")],
                                   "server_name string, database_name string, "
                                   "database_create_date date, change_tracking_enabled string")
    new = sync.insert_missing(state, staged, ["server_name", "database_name"],
                              {"flag_1": "N", "flag_2": "N"}).collect()
    assert [(r["database_name"], r["flag_1"], r["flag_2"]) for r in new] == [("b", "N", "N")]


def test_retention_cutoff_is_strict_and_missing_policy_keeps(spark):
    log = spark.createDataFrame([
        (1, "db", dt.datetime(2025, 12, 22), " Error "),   # exactly at the cutoff: kept
        (2, "db", dt.datetime(2025, 12, 21, 23, 59), "error"),  # before it: purged
        (3, "db", dt.datetime(2020, 1, 1), "debug"),      # no policy: kept
        (4, "db", None, "error"),                          # no time: kept
        (5, "db", dt.datetime(2020, 1, 1), None),          # no category: kept
    ], "log_id long, log_database string, logged_at timestamp_ntz, category string")
    policy = spark.createDataFrame([(1, "db", "error", 10)],
                                   "policy_id long, log_database string, category string, "
                                   "retention_days int")
    kept = sorted(r["log_id"] for r in
                  logs.retention_purge(log, policy, "2026-01-01 00:00:00").collect())
    assert kept == [1, 3, 4, 5]


def test_table_inventory_excludes_other_types_and_folds_literals(spark):
    tables = spark.createDataFrame([("s", "c", "dbo", "t", "BASE TABLE "),
                                    ("s", "c", "dbo", "v", "view"),
                                    ("s", "c", "dbo", "x", "SYNONYM")],
                                   "server_name string, table_catalog string, "
                                   "table_schema string, table_name string, table_type string")
    columns = spark.createDataFrame([("s", "c", "dbo", "t", "id", True)],
                                    "server_name string, table_catalog string, "
                                    "table_schema string, table_name string, "
                                    "column_name string, is_identity boolean")
    constraints = spark.createDataFrame([("s", "c", "dbo", "t", "pk", "Primary Key")],
                                        "server_name string, table_catalog string, "
                                        "table_schema string, table_name string, "
                                        "constraint_name string, constraint_type string")
    rows = {r["table_name"]: r for r in
            catalog.table_inventory(tables, columns, constraints).collect()}
    assert set(rows) == {"t", "v"}
    assert rows["t"]["has_identity"] == "Y" and rows["t"]["has_primary_key"] == "Y"
    assert rows["v"]["has_primary_key"] == "N"


def test_shared_constraint_names_flag_unless_qualified(spark):
    cols = spark.createDataFrame(
        [("s", "c", "s1", "t", "a", 1, "NO", "int", None),
         ("s", "c", "s1", "t", "b", 2, "NO", "int", None),
         ("s", "c", "s2", "u", "b", 1, "NO", "int", None)],
        "server_name string, table_catalog string, table_schema string, table_name string, "
        "column_name string, ordinal_position int, is_nullable string, data_type string, "
        "character_maximum_length int")
    cons = spark.createDataFrame([("s", "c", "s1", "t", "pk", "PRIMARY KEY"),
                                  ("s", "c", "s2", "u", "pk", "PRIMARY KEY")],
                                 "server_name string, table_catalog string, table_schema string, "
                                 "table_name string, constraint_name string, "
                                 "constraint_type string")
    usage = spark.createDataFrame([("s", "c", "s1", "t", "a", "pk"),
                                   ("s", "c", "s2", "u", "b", "pk")],
                                  "server_name string, table_catalog string, table_schema string, "
                                  "table_name string, column_name string, constraint_name string")
    loose = {(r["table_schema"], r["column_name"]): r["primary_key"]
             for r in catalog.column_inventory(cols, cons, usage).collect()}
    strict = {(r["table_schema"], r["column_name"]): r["primary_key"]
              for r in catalog.column_inventory(cols, cons, usage, qualified=True).collect()}
    assert loose == {("s1", "a"): "Y", ("s1", "b"): "Y", ("s2", "b"): "Y"}
    assert strict == {("s1", "a"): "Y", ("s1", "b"): "N", ("s2", "b"): "Y"}


def test_notebook_source_shapes_and_bad_json(spark):
    from cairn.operators.documents import notebook_cells, sql_file_cells
    # made-up notebook and SQL file texts for the test
    as_list = '{"cells":[{"cell_type":"code","metadata":{},"source":["a\\n","b"]}]}'
    as_text = '{"cells":[{"cell_type":"code","metadata":{},"source":"a\\nb"}]}'
    files = spark.createDataFrame(
        [("x.ipynb", "ipynb", as_list), ("y.IPYNB", "IPYNB", as_text),
         ("z.ipynb", "ipynb", '{"cells": ['), ("q.sql", "sql", "/* not json */ select 1"),
         ("r.txt", "txt", "ignored")], "full_name string, extension string, contents string")
    rows = {r["full_name"]: r for r in notebook_cells(files).collect()}
    assert rows["x.ipynb"]["code"] == rows["y.IPYNB"]["code"] == "a\nb"
    assert rows["z.ipynb"]["parse_error"] and rows["z.ipynb"]["cell_index"] is None
    (sql,) = sql_file_cells(files).collect()
    assert sql["code"] == "/* not json */ select 1" and sql["cell_name"] is None


def test_rule_lookup_missing_rule_deletes_nothing_and_gives_null(spark):
    from cairn.operators import projects as proj
    # made-up projects and rules for the test
    projects = spark.createDataFrame([(10, "Catalog Refresh"), (2, "catalog refresh b"),
                                      (1, "Catalog Refresh - c"), (7, "Other")],
                                     "project_id long, project_name string")
    rules = spark.createDataFrame([(3, "Cannot Run While Any", "Running")],
                                  "rule_id int, rule string, rule_qualifier string")
    prior = spark.createDataFrame([(10, 3), (2, 5), (7, 3)], "project_id long, rule_id int")
    found = proj.rule_lookup(rules, "Cannot Run While Any", "Running")
    kept = sorted(tuple(r) for r in proj.delete_by_lookup(prior, projects, "catalog refresh",
                                                          found).collect())
    assert kept == [(2, 5), (7, 3)]
    missing = proj.rule_lookup(rules, "No Such Rule")
    assert proj.delete_by_lookup(prior, projects, "catalog refresh", missing).count() == 3
    rows = proj.peer_constraints(projects, "catalog refresh", missing).collect()
    assert len(rows) == 3 and all(r["rule_id"] is None for r in rows)
    assert {r["referenced_projects"] for r in rows} == {"1,2,10"}
    rows = proj.peer_constraints(projects, "catalog refresh", found).collect()
    assert all(r["rule_id"] == 3 for r in rows)


@pytest.mark.parametrize("scale,null_safe,expected", [
    ("sf0.001", False, (15, 30, 90, 7, 8)), ("sf0.001", True, (15, 45, 75, 7, 8)),
    ("sf0.01", False, (150, 300, 900, 76, 74)), ("sf0.01", True, (150, 450, 750, 76, 74))])
def test_merge_counts_on_a_customer_pair(spark, scale, null_safe, expected):
    from conftest import data_dir
    customers = spark.read.parquet(f"{data_dir(scale)}/customer.parquet")
    r = F.col("c_custkey") % 10
    target = customers.filter(r != 0).select("c_custkey", "c_name", "c_nationkey",
                                             "c_acctbal", "c_mktsegment")
    source = (customers.filter(r != 1)
              .withColumn("c_mktsegment", F.when(r == 2, F.lit("CHANGED"))
                          .otherwise(F.col("c_mktsegment")))
              .withColumn("c_acctbal", F.when(r == 3, F.lit(None).cast("double"))
                          .otherwise(F.col("c_acctbal")))
              .withColumn("c_name", F.when(r == 4, F.concat("c_name", F.lit("*")))
                          .otherwise(F.col("c_name")))
              .select(*target.columns))
    plan = sync.merge_plan(target, source, ["c_custkey"], ["c_name", "c_acctbal", "c_mktsegment"],
                           scope=F.col("c_nationkey") < 13, null_safe=null_safe)
    counts = {row["action"]: row["row_count"] for row in sync.action_counts(plan).collect()}
    assert tuple(counts[a] for a in ["insert", "update", "unchanged", "delete",
                                     "protected"]) == expected


def test_names_that_differ_only_in_case(spark):
    """Made-up tables: stored spellings stay, whatever the extract writes."""
    keys, names = ["server", "name"], ["name"]
    stored = spark.createDataFrame([("s", "Sales", 1), ("s", "gone ", 1), ("S", "Sales", 1),
                                    ("s", None, 1), ("s", "x", 1), ("s", "X ", 2)],
                                   "server string, name string, n int")
    staged = spark.createDataFrame([("s", "SALES  ", 2), ("s", "new", 3), ("s", "x", 9)],
                                   "server string, name string, n int")
    bad = sync.ambiguous_keys([stored, staged], keys, names)
    clear, set_aside = sync.split_by_keys(staged, bad, names)
    assert [tuple(r) for r in set_aside.collect()] == [("s", "x", 9)]
    usable, kept = sync.split_by_keys(stored, bad, names)
    assert kept.count() == 2
    scope = spark.createDataFrame([("s", "GONE"), ("s", "SALES")], "server string, name string")
    plan = sync.merge_plan(usable, clear, keys, ["n"], scope=scope, ignoring_case=names)
    assert {tuple(r) for r in plan.collect()} == {
        ("s", "Sales", 2, "update"), ("s", "gone ", 1, "delete"), ("S", "Sales", 1, "protected"),
        ("s", None, 1, "protected"), ("s", "new", 3, "insert")}
    with pytest.raises(Exception, match="two source rows share the key"):
        sync.merge_plan(usable, clear.union(clear), keys, ["n"], ignoring_case=names).collect()
