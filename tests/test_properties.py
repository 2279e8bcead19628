"""Properties of the merge, history and retention operators on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairn.operators import history, logs, sync
from cairn.sources.tables import COLUMN_HISTORY_SCHEMA, COLUMN_KEY

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
ROW = ("server_name string, database_name string, table_schema string, table_name string, "
       "column_name string, ordinal_position int, is_nullable string, data_type string, "
       "char_max_length int, primary_key string")
COMPARE = ["ordinal_position", "is_nullable", "data_type", "char_max_length", "primary_key"]

keys = st.tuples(st.sampled_from(["s1", "s2"]), st.sampled_from(["a", "b", "c"]),
                 st.just("dbo"), st.sampled_from(["t", "u"]), st.sampled_from(["x", "y", "z"]))
attrs = st.tuples(st.integers(1, 3), st.sampled_from(["YES", "NO"]),
                  st.sampled_from(["int", "varchar"]), st.one_of(st.none(), st.just(50)),
                  st.sampled_from(["Y", "N"]))


def unique_rows(draw_list):
    seen = {}
    for k, a in draw_list:
        seen.setdefault(k, a)
    return [k + a for k, a in seen.items()]


table_rows = st.lists(st.tuples(keys, attrs), max_size=12).map(unique_rows)
scopes = st.sets(st.tuples(st.sampled_from(["s1", "s2"]), st.sampled_from(["a", "b", "c"])))


@SETTINGS
@given(target=table_rows, source=table_rows, scope=scopes, null_safe=st.booleans())
def test_merge_counts_scope_and_idempotence(spark, target, source, scope, null_safe):
    t = spark.createDataFrame(target, ROW)
    s = spark.createDataFrame(source, ROW)
    sc = spark.createDataFrame(sorted(scope), "server_name string, database_name string")
    plan = sync.merge_plan(t, s, COLUMN_KEY, COMPARE, scope=sc, null_safe=null_safe)
    counts = {r["action"]: r["row_count"] for r in sync.action_counts(plan).collect()}
    assert counts["insert"] + counts["update"] + counts["unchanged"] == len(source)
    assert (counts["update"] + counts["unchanged"] + counts["delete"] + counts["protected"]
            == len(target))
    deleted = {tuple(r[:5]) for r in plan.filter("action = 'delete'").collect()}
    assert all((k[0], k[1]) in scope for k in deleted)
    once = sync.merged(plan)
    again = sync.merge_plan(once, s, COLUMN_KEY, COMPARE, scope=sc, null_safe=null_safe)
    assert {r["action"] for r in again.collect()} <= {"unchanged", "protected"}


day = st.dates(dt.date(2024, 1, 1), dt.date(2025, 12, 1))


@SETTINGS
@given(rows=st.lists(st.tuples(keys, attrs, day), max_size=10), source=table_rows)
def test_scd_merge_keeps_one_open_version_and_unique_keys(spark, rows, source):
    seen = {}
    for k, a, d in rows:
        seen.setdefault(k, (a, d))
    hist_rows = [(i + 1, *k, *a, "Y", d, dt.date(9999, 12, 31), d, d)
                 for i, (k, (a, d)) in enumerate(seen.items())]
    h = spark.createDataFrame(hist_rows, COLUMN_HISTORY_SCHEMA)
    s = spark.createDataFrame(source, ROW)
    out = history.scd_merge(h, s, COLUMN_KEY, ["is_nullable", "data_type", "char_max_length"],
                            ["ordinal_position", "primary_key"], "2026-01-02", "column_sk")
    rows_out = out.collect()
    assert len({r["column_sk"] for r in rows_out}) == len(rows_out)
    open_per_key = {}
    for r in rows_out:
        if r["row_expiration_date"] == dt.date(9999, 12, 31):
            k = tuple(r[c] for c in COLUMN_KEY)
            open_per_key[k] = open_per_key.get(k, 0) + 1
    assert all(v == 1 for v in open_per_key.values())
    assert set(open_per_key) >= {tuple(r[:5]) for r in source}
    problems = history.integrity_problems(out, COLUMN_KEY).filter("problem = 'overlap'")
    assert problems.count() == 0


@SETTINGS
@given(log=st.lists(st.tuples(
    st.sampled_from(["ctl_main", "ctl_framework"]),
    st.one_of(st.none(), st.datetimes(dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 5))),
    st.one_of(st.none(), st.sampled_from(["error", " Error ", "INFO", "debug", "warning"]))),
    max_size=15))
def test_retention_kept_and_purged_partition_the_log(spark, log):
    rows = [(i, db, ts, cat) for i, (db, ts, cat) in enumerate(log)]
    df = spark.createDataFrame(rows, "log_id long, log_database string, "
                                     "logged_at timestamp_ntz, category string")
    policy = spark.createDataFrame([(1, "ctl_main", "error", 90), (2, "ctl_main", "info", 14),
                                    (3, "ctl_framework", "warning", 21)],
                                   "policy_id long, log_database string, category string, "
                                   "retention_days int")
    plan = logs.retention_plan(df, policy, "2026-01-01 00:00:00")
    kept = plan.filter(~F.col("purged")).count()
    purged = plan.filter(F.col("purged")).count()
    assert kept + purged == len(rows)
    assert logs.retention_purge(df, policy, "2026-01-01 00:00:00").count() == kept


pieces = st.sampled_from(["/*${", "}*/", "/**/", "<#${", "}#>", "<##>", "${", "}", "'",
                          "a", "sys:", "x-y", "\n", " ", "O'Neil", "\r\n", "*/", "/*"])
texts = st.lists(st.lists(pieces, max_size=14).map("".join), min_size=1, max_size=25)


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(codes=texts)
def test_placeholder_scan_and_binding_match_python(spark, codes):
    from brute_documents import bind, placeholders
    from cairn.operators import documents
    # made-up cell texts for the test
    cells = spark.createDataFrame([("f.sql", i, "code", c) for i, c in enumerate(codes)],
                                  "full_name string, cell_index int, cell_type string, "
                                  "code string")
    values = {"a": "v'1", "x-y": "2", "sys:a": "S"}
    found = {}
    for r in documents.extract_parameters(cells).collect():
        found.setdefault(r["cell_index"], []).append(
            (r["occurrence"], r["name"], r["syntax"], r["default_value"]))
    bound = {r["cell_index"]: (r["bound_code"], list(r["unresolved"]))
             for r in documents.bind_parameters(cells, values).collect()}
    for i, code in enumerate(codes):
        want = [(n + 1, name, syntax, default)
                for n, (_, name, syntax, default) in enumerate(placeholders(code))]
        assert sorted(found.get(i, [])) == want
        assert bound[i] == bind(code, values)


words = st.sampled_from(["# Load", "## Merge state ", "text", "#no space", " # indented",
                         "line\r", "", "Δ"])
source_text = st.lists(words, max_size=4).map("\n".join)
cell = st.fixed_dictionaries({
    "cell_type": st.sampled_from(["code", "markdown", "raw"]),
    "source": st.one_of(source_text, st.lists(source_text, max_size=3)),
    "metadata": st.one_of(st.just({}), st.fixed_dictionaries({"jobcell": st.fixed_dictionaries(
        {}, optional={"cell_name": st.sampled_from(["A", "B "]),
                      "connection": st.sampled_from(["conn_a", "conn_b"])})}))})
notebook = st.one_of(st.lists(cell, max_size=5).map(lambda cs: {"cells": cs}),
                     st.sampled_from(['{"cells": [', "[1, 2]", '{"cells": 3}', "not json"]))


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(books=st.lists(notebook, min_size=1, max_size=6))
def test_notebook_cells_match_python(spark, books):
    import json
    from collections import Counter
    from brute_documents import notebook_cells as brute
    from cairn.operators.documents import notebook_cells
    # made-up notebooks for the test
    files = [{"full_name": f"n{i}.ipynb", "extension": "ipynb",
              "contents": b if isinstance(b, str) else json.dumps(b)}
             for i, b in enumerate(books)]
    df = spark.createDataFrame([(f["full_name"], f["extension"], f["contents"]) for f in files],
                               "full_name string, extension string, contents string")
    got = Counter(tuple(r) for r in notebook_cells(df).collect())
    assert got == Counter(brute(files))
