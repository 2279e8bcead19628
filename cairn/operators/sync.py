"""Current-state maintenance: scoped three-way merge, guarded inserts and scoped deletes.

Parquet tables cannot be updated in place, so each operator returns a lazy frame from
which both the new table contents and the per-action row counts derive. The merge plan
tags every row with one action:

``insert``     a source row whose key the target lacks
``update``     a matched row whose compared columns changed
``unchanged``  a matched row left as it was
``delete``     a target row the source lacks, inside the delete scope
``protected``  a target row the source lacks, outside the delete scope

A key with a NULL part never matches, as under SQL equality: such a source row is
inserted and such a target row is deleted when in scope.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.columns import all_not_null, differs

ACTIONS = ["insert", "update", "unchanged", "delete", "protected"]
KEEP = ["insert", "update", "unchanged", "protected"]
CHANGES = ["insert", "update", "delete"]


# Names that differ only in case or trailing spaces are equal, as in most database catalogs.
NAME_COLLATION = "UTF8_LCASE_RTRIM"


def match_columns(keys: list[str], ignoring_case: list[str]) -> list[str]:
    """The columns that ``with_match_columns`` leaves to match ``keys`` by."""
    return [f"_form_{k}" if k in ignoring_case else k for k in keys]


def with_match_columns(rows: DataFrame, ignoring_case: list[str]) -> DataFrame:
    """Add a case-insensitive form of each column of ``ignoring_case`` next to its spelling."""
    return rows.withColumns({f"_form_{k}": F.collate(F.col(k), NAME_COLLATION)
                             for k in ignoring_case}) if ignoring_case else rows


def ambiguous_keys(tables: list[DataFrame], keys: list[str],
                   ignoring_case: list[str]) -> DataFrame:
    """Keys that several rows of one of the tables share when case is ignored.

    The result has the columns of ``match_columns``. A key with a NULL part is none.
    """
    on = match_columns(keys, ignoring_case)
    return reduce(DataFrame.unionByName, [
        with_match_columns(rows.select(*keys), ignoring_case).where(all_not_null(keys))
        .groupBy(*on).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
        for rows in tables]).distinct()


def split_by_keys(rows: DataFrame, found: DataFrame,
                  ignoring_case: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` without those that have a key of ``found``, and those that do."""
    marked = with_match_columns(rows, ignoring_case)
    return tuple(marked.join(found, found.columns, how).select(rows.columns)
                 for how in ("left_anti", "left_semi"))


def fail_on_duplicate_keys(source: DataFrame, keys: list[str], what: str = "source") -> DataFrame:
    """Pass ``source`` through, raising at run time if two rows share a non-NULL key.

    The check is a window over the key, which the following join on the same key reuses,
    so it adds no shuffle.
    """
    count = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    bad = (count > 1) & all_not_null(keys)
    message = F.concat(F.lit(f"two {what} rows share the key "),
                       F.to_json(F.struct(*keys)))
    return (source.withColumn("_dup", bad)
            .filter(F.when(F.col("_dup"), F.raise_error(message)).otherwise(F.lit(True)))
            .drop("_dup"))


def in_scope(target: DataFrame, scope, ignoring_case: list[str] = ()) -> DataFrame:
    """Add boolean ``_in_scope`` to target rows.

    ``scope`` is a boolean Column over target columns, or a DataFrame of scope keys whose
    columns are target columns (for example the server and database pairs an extract
    covers), or None for an unlimited scope. A NULL predicate keeps the row.
    """
    if scope is None:
        return target.withColumn("_in_scope", F.lit(True))
    if isinstance(scope, Column):
        return target.withColumn("_in_scope", F.coalesce(scope, F.lit(False)))
    folded = [k for k in scope.columns if k in ignoring_case]
    keys = match_columns(scope.columns, folded)
    marks = with_match_columns(scope, folded).select(*keys).distinct().withColumn(
        "_in_scope", F.lit(True))
    return (with_match_columns(target, folded).join(marks, keys, "left")
            .select(*target.columns, F.coalesce("_in_scope", F.lit(False)).alias("_in_scope")))


def merge_plan(target: DataFrame, source: DataFrame, keys: list[str], compare: list[str],
               scope=None, defaults: dict | None = None, null_safe: bool = False,
               check_duplicates: bool = True,
               update_columns: list[str] | None = None,
               ignoring_case: list[str] = ()) -> DataFrame:
    """Tag every row of a three-way merge with its action and its new values.

    Output: the target's columns, then ``action``. Matched rows are updated when a
    compared column differs (NULLs ignored unless ``null_safe``); an update copies every
    compared column from the source, NULLs included, and keeps target-only columns.
    Inserted rows take source values, then ``defaults`` for columns the source lacks.
    Deleted rows keep their target values and are dropped by ``merged``.
    ``update_columns`` widens what an update copies (by default the compared columns),
    for example to replace a whole row when only some columns decide whether it changed.
    Key columns named in ``ignoring_case`` also match, in the scope as well, when they differ
    in case or trailing spaces; matched rows keep the target's spelling. Keys that this makes
    ambiguous have to be taken out first (``ambiguous_keys``).

    One full outer join on the key does all matching; the target's scope is marked before
    it, by a join to the (small) scope keys that the planner broadcasts when it measures
    them small enough.
    """
    defaults = defaults or {}
    copied = set(update_columns or compare) | set(compare)
    tcols = target.columns
    scols = set(source.columns)
    if check_duplicates:
        source = fail_on_duplicate_keys(
            with_match_columns(source, ignoring_case), match_columns(keys, ignoring_case)
        ).select(source.columns)
    s = source.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                      *[F.col(c).alias(f"_s_{c}") for c in source.columns if c not in keys],
                      F.lit(True).alias("_s"))
    t = in_scope(target, scope, ignoring_case)
    t = t.select(*[F.col(k).alias(f"_j{i}") for i, k in enumerate(keys)],
                 *[F.col(c).alias(f"_t_{c}") for c in tcols if c not in keys],
                 "_in_scope", F.lit(True).alias("_t"))
    form = lambda c, k: F.collate(F.col(c), NAME_COLLATION) if k in ignoring_case else F.col(c)
    cond = reduce(lambda a, b: a & b, [form(f"_k{i}", k) == form(f"_j{i}", k)
                                       for i, k in enumerate(keys)])
    j = s.join(t, cond, "full_outer")
    matched = F.col("_s").isNotNull() & F.col("_t").isNotNull()
    changed = reduce(lambda a, b: a | b,
                     [differs(F.col(f"_s_{c}"), F.col(f"_t_{c}"), null_safe)
                      for c in compare], F.lit(False))
    action = (F.when(matched & changed, "update")
              .when(matched, "unchanged")
              .when(F.col("_s").isNotNull(), "insert")
              .when(F.col("_in_scope"), "delete")
              .otherwise("protected"))
    j = j.withColumn("action", action)
    from_source = F.col("action").isin("insert", "update")
    out = []
    for c in tcols:
        if c in keys:
            i = keys.index(c)
            v = F.when(F.col("_t").isNotNull(), F.col(f"_j{i}")).otherwise(F.col(f"_k{i}"))
        elif c in copied:
            v = F.when(from_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            if c in scols:
                new = F.col(f"_s_{c}")
            elif c in defaults:
                new = F.lit(defaults[c])
            else:
                new = F.lit(None)
            v = F.when(F.col("action") == "insert", new).otherwise(F.col(f"_t_{c}"))
        dtype = target.schema[c].dataType
        out.append(v.cast(dtype).alias(c))
    return j.select(*out, "action")


def merged(plan: DataFrame) -> DataFrame:
    """New table contents from a merge plan: every row but the deleted ones."""
    return plan.filter(F.col("action") != "delete").drop("action")


def action_counts(plan: DataFrame, actions=ACTIONS) -> DataFrame:
    """Row count per action, with a zero row for every action that did not occur."""
    spark = plan.sparkSession
    names = spark.createDataFrame([(a,) for a in actions], "action string")
    counts = plan.groupBy("action").agg(F.count("*").alias("row_count"))
    return (names.join(counts, "action", "left")
            .select("action", F.coalesce("row_count", F.lit(0)).cast("long")
                    .alias("row_count")))


def counting_metrics(actions=ACTIONS) -> list[Column]:
    """Aggregates for ``DataFrame.observe``: one count per action, named after it."""
    return [F.count(F.when(F.col("action") == a, 1)).alias(a) for a in actions]


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key the target lacks, ready to be appended; never updates a row."""
    return rows.join(target.select(*keys).distinct(), keys, "left_anti")


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str],
                   defaults: dict | None = None) -> DataFrame:
    """Source rows with keys the target lacks, shaped like the target.

    Existing rows are never touched, so a changed attribute of a stored row stays as it
    was stored.
    """
    defaults = defaults or {}
    new = source.join(target.select(*keys).distinct(), keys, "left_anti")
    cols = []
    for f in target.schema.fields:
        if f.name in new.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return new.select(*cols)


def delete_missing(target: DataFrame, source_keys: DataFrame, keys: list[str],
                   scope_keys: DataFrame | None = None) -> DataFrame:
    """Target rows kept after deleting in-scope rows whose key the source lacks.

    ``scope_keys`` holds the scope as key columns (for example the servers an extract
    covers); without it every row is in scope.
    """
    found = source_keys.select(*keys).distinct().withColumn("_found", F.lit(True))
    marked = in_scope(target, scope_keys).join(found, keys, "left")
    return (marked.filter(~(F.col("_in_scope") & F.col("_found").isNull()))
            .drop("_in_scope", "_found"))


def changed_tables(state: DataFrame, staged: DataFrame) -> DataFrame:
    """Tables (server, database, schema, name) whose column rows differ, as sets, between
    the stored state and a new extract. NULLs equal each other."""
    rows = (state.withColumn("_new", F.lit(False))
            .unionByName(staged.select(*state.columns).withColumn("_new", F.lit(True))))
    return (rows.groupBy(*state.columns).agg(F.min("_new").alias("_a"), F.max("_new").alias("_b"))
            .where("_a = _b")
            .select("server_name", "database_name", "table_schema", "table_name").distinct())


def replace_where(target: DataFrame, rows: DataFrame, predicate: Column) -> DataFrame:
    """Target rows for which ``predicate`` is not true, plus ``rows`` by column name."""
    kept = target.filter(~F.coalesce(predicate, F.lit(False)))
    return kept.unionByName(align_columns(rows, target.schema))


def align_columns(rows: DataFrame, schema: T.StructType) -> DataFrame:
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def literal_rows(spark: SparkSession, rows: list[dict], schema: T.StructType) -> DataFrame:
    """A small frame of rows given by column name; missing columns are NULL."""
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
