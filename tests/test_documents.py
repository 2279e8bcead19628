import os

import pytest
from pyspark.sql import functions as F

from cairn.operators.documents import reapply_defaults
from cairn.sources.store import TableStore
from brute_documents import (latest_files, notebook_cells, placeholders,
                             sql_file_cells)

SCALES = ["sf0.001", "odd"]


def code_cells(folder):
    rows = notebook_cells(latest_files(folder)) + sql_file_cells(latest_files(folder))
    return [r for r in rows if r[2] == "code" and r[4] is not None]


def plain_defaults(cells, previous):
    known = {}
    for full_name, _, _, _, code, *_ in previous:
        for _, name, syntax, default in placeholders(code):
            if default is not None:
                known.setdefault((full_name, name, syntax), set()).add(default)
    rows = []
    for full_name, index, _, cell_name, code, *_ in cells:
        done, at, replaced = "", 0, 0
        for text, name, syntax, default in placeholders(code):
            start = code.index(text, at)
            old = known.get((full_name, name, syntax), ())
            new = next(iter(old)) if default is not None and len(old) == 1 else default
            replaced += new != default
            marks = ("/*${%s}*/%s/**/" if syntax == "comment" else "<#${%s}#>%s<##>")
            done += code[at:start] + (text if default is None else marks % (name, new))
            at = start + len(text)
        rows.append((full_name, index, cell_name, done + code[at:], replaced))
    return rows


def test_reapplied_defaults_stay(spark):
    """Made-up cells: one default in all earlier cells is taken over, two are not."""
    kind = "full_name string, cell_index int, cell_type string, cell_name string, code string"
    cell = lambda i, code: ("f", i, "code", None, code)
    old = spark.createDataFrame([cell(0, "/*${a}*/$1/**/ <#${a}#>s<##> /*${b}*/1/**/"),
                                 cell(1, "/*${b}*/2/**/ ${a}")], kind)
    new = spark.createDataFrame([cell(0, "x/*${a}*/0/**/<#${a}#>s<##>/*${b}*/3/**/${a}\n")], kind)
    once = reapply_defaults(new, old)
    assert [tuple(r)[3:] for r in once.collect()] == [
        ("x/*${a}*/$1/**/<#${a}#>s<##>/*${b}*/3/**/${a}\n", 1)]
    again = reapply_defaults(once.withColumn("cell_type", F.lit("code")), old)
    assert [tuple(r)[3:] for r in again.collect()] == [(once.first()["code"], 0)]


def test_store_removes_only_superseded_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    adopted = str(tmp_path / "given")
    spark.range(3).write.parquet(adopted)
    store.adopt("t", [adopted])
    for n in (1, 2):
        store.write("t", spark.range(n))
    store.append("t", spark.range(5))
    assert store.remove_superseded("t", keep=1) == 1  # the one-row version
    assert store.remove_superseded("t", keep=1) == 0
    assert store.read("t").count() == 7 and spark.read.parquet(adopted).count() == 3
    assert len(os.listdir(tmp_path / "store" / "t")) == 2
    assert TableStore(spark, store.root).read("t").count() == 7
