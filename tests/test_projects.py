import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairn.operators.projects import dependency_groups, table_references
from cairn.plans import projects
from cairn.plans.state import staged_columns
from cairn.session import work_folder
from cairn.sources.store import TableStore, align_to
from cairn.sources.tables import COLUMN_STATE_SCHEMA
from brute_documents import latest_files, placeholders
from brute_projects import cells_of, deployed_files, groups, impact, resolve, table
from conftest import data_dir
from oracle import assert_same, duck, rows_of

SCALES = ["sf0.001", "odd"]
IMPORT_COLS = ["project_id", "project_name", "sequence_number", "full_name", "cell_name",
               "cell_index", "code", "resolved"]


def brute_import(folder):
    return Counter(tuple(r[c] for c in IMPORT_COLS)
                   for r in resolve(folder, cells_of(latest_files(folder))))


@pytest.mark.parametrize("scale", SCALES)
def test_project_import(spark, scale):
    folder = data_dir(scale)
    assert Counter(rows_of(projects.project_import(spark, folder))) == brute_import(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_project_setup_returns_the_import(spark, scale):
    folder = data_dir(scale)
    assert Counter(rows_of(projects.project_setup(spark, folder))) == brute_import(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_unresolved(spark, scale):
    folder = data_dir(scale)
    cells = cells_of(latest_files(folder))
    files = {c[0] for c in cells if c[2] == "code"}
    want = Counter((r["project_name"], r["sequence_number"], r["full_name"], r["cell_name"],
                    "no_file" if r["full_name"] not in files else "no_cell")
                   for r in resolve(folder, cells) if not r["resolved"])
    assert Counter(rows_of(projects.unresolved_cell_references(spark, folder))) == want


@pytest.mark.parametrize("scale", SCALES)
def test_impact_check(spark, scale):
    folder = data_dir(scale)
    assert Counter(rows_of(projects.impact_check(spark, folder))) == Counter(impact(folder))


@pytest.mark.parametrize("scale", SCALES)
def test_connection_usage(spark, scale):
    folder = data_dir(scale)
    cells = cells_of(latest_files(folder))
    res = resolve(folder, cells)
    want = {}
    for c in cells:
        if c[2] == "code" and c[5] is not None:
            w = want.setdefault(c[5], [0, set(), set()])
            w[0] += 1
            w[1].add(c[0])
    for r in res:
        if r["resolved"] and r["connection"] in want:
            want[r["connection"]][2].add(r["project_name"])
    want = Counter((k, n, len(f), tuple(sorted(p))) for k, (n, f, p) in want.items())
    assert Counter(rows_of(projects.connection_usage(spark, folder))) == want


@pytest.mark.parametrize("scale", SCALES)
def test_dependency_groups(spark, scale):
    folder = data_dir(scale)
    got = Counter(rows_of(projects.project_dependency_groups(spark, folder)))
    assert got == Counter(groups(folder))


def test_dependency_groups_of_a_long_chain(spark):
    """A chain of 60 projects, named in mixed order, and one project without a resource."""
    names = [f"p{i * 37 % 60:02d}" for i in range(60)]
    links = [(n, f"r{i + k}") for i, n in enumerate(names) for k in (0, 1)] + [("alone", None)]
    rows = dependency_groups(spark.createDataFrame(links, "project_name string, resource string"))
    assert Counter(rows_of(rows)) == Counter([(n, "p00", 60) for n in names] +
                                             [("alone", "alone", 1)])


def test_peer_constraints(spark):
    folder = data_dir("odd")
    rows = projects.peer_constraints(spark, folder).collect()
    fam = sorted(p["project_id"] for p in table(folder, "projects")
                 if p["project_name"].lower().startswith("catalog refresh"))
    assert sorted(r["project_id"] for r in rows) == fam
    listed = ",".join(str(i) for i in fam)
    assert all(r["referenced_projects"] == listed and r["rule_id"] == 3 for r in rows)
    assert all(r["wait_time_quantity"] == 1 and r["wait_time_unit"] == "Minutes" for r in rows)
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids) and all(len(i) == 36 for i in ids)


@pytest.mark.parametrize("scale", SCALES)
def test_project_cell_tables(spark, scale):
    folder = data_dir(scale)
    assert_same(projects.project_cell_replace(spark, folder), folder,
                projects.PROJECT_CELL_REPLACE_SQL)
    assert_same(projects.project_cells_append(spark, folder), folder,
                projects.PROJECT_CELLS_APPEND_SQL)


def packages_of(folder, files):
    return [tuple(r[c] for c in IMPORT_COLS) for r in resolve(folder, cells_of(files))]


@pytest.mark.parametrize("scale", SCALES)
def test_redeploy_replaces_one_family(spark, scale):
    folder = data_dir(scale)
    family = lambda row: row[1].lower().startswith("catalog refresh")
    want = Counter([r for r in packages_of(folder, latest_files(folder)) if family(r)] +
                   [r for r in packages_of(folder, deployed_files(folder)) if not family(r)])
    assert Counter(rows_of(projects.project_redeploy(spark, folder))) == want


def test_setup_replaces_packages_and_reports(spark, tmp_path):
    folder = data_dir("odd")
    store = TableStore(spark, str(tmp_path))
    old = "1L, {}, 1, 'old.sql', 'gone', 0, 'SELECT 1', true"
    name = table(folder, "project_cells")[0]["project_name"].replace("'", "\\'")
    kind = projects.project_import(spark, folder).schema
    rows = spark.sql(f"SELECT {old.format(chr(39) + name + chr(39))} "
                     f"UNION ALL SELECT {old.format(repr('Not defined any more'))}")
    store.write("packages", align_to(rows.toDF(*kind.names), kind))
    got = Counter(rows_of(projects.project_setup(spark, folder, store)))
    assert got - brute_import(folder) == Counter(
        [(1, "Not defined any more", 1, "old.sql", "gone", 0, "SELECT 1", True)])
    assert not brute_import(folder) - got
    assert Counter(rows_of(store.read("impact_report"))) == Counter(impact(folder))
    assert store.read("unresolved_report").count() == sum(
        n for r, n in brute_import(folder).items() if not r[-1])


PART = r"(?:[A-Za-z0-9_]+|\[[^\]]*\])"


def named_tables(code):
    """(schema, table) pairs behind each introducing word, found word by word."""
    found = set()
    for word in re.finditer(r"(?i)(?<![a-z0-9_])(from|join|using|into|insert|update|delete|merge"
                            r"|table)\s+", code, re.A):
        name = re.compile(rf"{PART}(\.{PART})+", re.A).match(code, word.end())
        if name:
            parts = re.findall(PART, name.group())[-2:]
            found.add(tuple(re.sub(r"(?s)^\[(.*)\]$", r"\1", p).lower() for p in parts))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_change_impact(spark, scale):
    folder = data_dir(scale)
    _, state = duck(folder, "SELECT * FROM column_state")
    staged = rows_of(staged_columns(spark, folder).select(*COLUMN_STATE_SCHEMA.names))
    where = {}
    for row in set(state) ^ set(staged):
        if row[2] is not None:
            where.setdefault((row[2].lower(), row[3].lower()), set()).add(row[:2])
    cells = {(r["project_name"], r["full_name"], r["cell_index"], r["code"])
             for r in resolve(folder, cells_of(latest_files(folder))) if r["resolved"]}
    want = Counter((project, *pair) for project, _, _, code in cells
                   for pair in named_tables(code) if pair in where)
    got = rows_of(projects.schema_change_impact(spark, folder))
    assert Counter(got) == Counter((*key, n, len(where[key[1:]])) for key, n in want.items())


def test_table_references(spark):
    code = ("MERGE INTO dbo.T USING [my db].[My Schema].[a.b] x -- from a.b.C_1\n"
            "SELECT * FROM single; UPDATE\t[s].t2; xfrom no.no; delete from from p.q")
    (row,) = spark.createDataFrame([(code,)], "code string").select(
        table_references(F.col("code"))).collect()
    assert {tuple(r) for r in row[0]} == {("dbo", "t"), ("my schema", "a.b"), ("b", "c_1"),
                                          ("s", "t2"), ("p", "q")}


def parameters(folder, files):
    """Per project and parameter: the sorted defaults in the project's resolved cells."""
    cells, found = cells_of(files), {}
    for r in resolve(folder, cells):
        for _, name, _, default in (placeholders(r["code"]) if r["resolved"] else ()):
            if not name.startswith("sys:"):
                found.setdefault((r["project_name"], name), set()).update(
                    [] if default is None else [default])
    return {k: tuple(sorted(v)) for k, v in found.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_parameter_impact_check(spark, scale):
    folder = data_dir(scale)
    new, old = parameters(folder, latest_files(folder)), parameters(folder, deployed_files(folder))
    want = Counter(
        (p, n, "new" if (p, n) not in old else "removed" if (p, n) not in new else
         "changed" if old[p, n] != new[p, n] else "unchanged", old.get((p, n), ()),
         new.get((p, n), ()), tuple(sorted(q for q, m in new if m == n and q != p)))
        for p, n in {**new, **old})
    assert len({r[2] for r in want}) > 1
    assert Counter(rows_of(projects.parameter_impact_check(spark, folder))) == want


def test_impact_checks_write_nothing(spark):
    run = work_folder(spark).removeprefix("file:")
    files = lambda: {os.path.join(d, f) for d, _, fs in os.walk(run) for f in fs}
    before = files()
    for check in (projects.impact_check, projects.parameter_impact_check):
        assert check(spark, data_dir("sf0.001")).count()
    assert files() == before
