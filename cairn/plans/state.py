"""Current-state maintenance of servers, databases and columns from new extracts.

The staged column extract is the column inventory; the stored current state is
``column_state``. The delete scope of a merge is the set of (server, database) pairs the
database extract lists, so a run over some servers never deletes rows of the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import differs, fold
from cairn.operators import catalog as cat
from cairn.operators import sync
from cairn.plans.catalog import COLUMN_INVENTORY_SQL, column_inventory
from cairn.session import new_run_folder
from cairn.sources.store import TableStore
from cairn.sources.tables import (COLUMN_HISTORY_SCHEMA, COLUMN_KEY, read_table)

COLUMN_COMPARE = ["ordinal_position", "is_nullable", "data_type", "char_max_length",
                  "primary_key"]


def staged_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The column extract as staged for a merge (the inventory without its source tag)."""
    return column_inventory(spark, folder).drop("row_data_source")


def extract_scope(databases: DataFrame) -> DataFrame:
    """(server_name, database_name) pairs an extract covers: its delete scope."""
    return databases.select("server_name", F.col("name").alias("database_name")).distinct()


def column_merge(spark: SparkSession, folder: str, null_safe: bool = False) -> DataFrame:
    """The tagged merge plan of the staged columns into the stored column state."""
    return sync.merge_plan(read_table(spark, folder, "column_state"),
                           staged_columns(spark, folder), COLUMN_KEY, COLUMN_COMPARE,
                           scope=extract_scope(read_table(spark, folder, "cat_databases")),
                           null_safe=null_safe)


def _write_and_read(spark: SparkSession, label: str, name: str, df: DataFrame) -> DataFrame:
    store = TableStore(spark, new_run_folder(spark, label))
    store.write(name, df)
    return store.read(name)


def column_merge_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The new column state after merging the extract (NULL changes ignored)."""
    return _write_and_read(spark, "column_merge_sync", "column_state",
                           sync.merged(column_merge(spark, folder)))


def column_merge_sync_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The new column state when a change to or from NULL also counts as a change."""
    return sync.merged(column_merge(spark, folder, null_safe=True))


def column_merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per merge action, including rows the delete scope protects."""
    return sync.action_counts(column_merge(spark, folder))


def schema_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per database: columns added, changed, unchanged, dropped and stale."""
    plan = column_merge(spark, folder, null_safe=True)
    names = {"insert": "added", "update": "changed", "unchanged": "unchanged",
             "delete": "dropped", "protected": "stale"}
    return (plan.groupBy("server_name", "database_name")
            .agg(*[F.count(F.when(F.col("action") == a, 1)).alias(n)
                   for a, n in names.items()]))


def column_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute that differs between a stored and an extracted column."""
    s = staged_columns(spark, folder)
    t = read_table(spark, folder, "column_state")
    s = s.select(*COLUMN_KEY, *[F.col(c).alias(f"s_{c}") for c in COLUMN_COMPARE])
    t = t.select(*COLUMN_KEY, *[F.col(c).alias(f"t_{c}") for c in COLUMN_COMPARE])
    both = s.join(t, COLUMN_KEY)
    changes = F.array(*[
        F.struct(F.lit(c).alias("attribute"),
                 F.col(f"t_{c}").cast("string").alias("old_value"),
                 F.col(f"s_{c}").cast("string").alias("new_value"),
                 differs(F.col(f"s_{c}"), F.col(f"t_{c}"), True).alias("_differs"))
        for c in COLUMN_COMPARE])
    return (both.select(*COLUMN_KEY, F.inline(F.filter(changes, lambda x: x["_differs"])))
            .drop("_differs"))


def server_registration(spark: SparkSession, folder: str) -> DataFrame:
    """The server registry plus every extracted server it lacks."""
    registry = (read_table(spark, folder, "column_state").select("server_name").distinct()
                .withColumn("server_type", F.lit("SQL Server")))
    seen = (read_table(spark, folder, "cat_databases").select("server_name").distinct()
            .withColumn("server_type", F.lit("SQL Server")))
    return registry.unionByName(sync.insert_if_absent(registry, seen, ["server_name"]))


def stored_databases(spark: SparkSession, folder: str) -> DataFrame:
    """The (server, database) pairs the stored column state knows."""
    return (read_table(spark, folder, "column_state")
            .select("server_name", "database_name").distinct())


def database_delete_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Stored databases kept after removing those an extracted server no longer lists."""
    extract = read_table(spark, folder, "cat_databases")
    return sync.delete_missing(stored_databases(spark, folder), extract_scope(extract),
                               ["server_name", "database_name"],
                               scope_keys=extract.select("server_name"))


def database_insert_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Newly extracted databases, with both state flags defaulted to 'N'."""
    inventory = cat.database_inventory(read_table(spark, folder, "cat_databases"))
    new = inventory.join(stored_databases(spark, folder), ["server_name", "database_name"],
                         "left_anti")
    return new.select("server_name", "database_name", "database_create_date",
                      "change_tracking_enabled", F.lit("N").alias("flag_1"),
                      F.lit("N").alias("flag_2"))


def stage_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load the column extract into a staging table twice; the table holds it once."""
    store = TableStore(spark, new_run_folder(spark, "stage_reload"))
    extract = column_inventory(spark, folder)
    store.write("stg_dim_column", extract)
    store.write("stg_dim_column", extract)
    return store.read("stg_dim_column")


def history_table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the history table only when absent, load it, and create it again."""
    store = TableStore(spark, new_run_folder(spark, "history_table_create"))
    store.create_if_absent("column_history", COLUMN_HISTORY_SCHEMA)
    store.append("column_history", read_table(spark, folder, "column_history"))
    store.create_if_absent("column_history", COLUMN_HISTORY_SCHEMA)
    return store.read("column_history")


def _merge_sql(null_safe: bool) -> str:
    if null_safe:
        diff = " OR ".join(f"s_{c} IS DISTINCT FROM t_{c}" for c in COLUMN_COMPARE)
    else:
        diff = " OR ".join(f"coalesce(s_{c} <> t_{c}, false)" for c in COLUMN_COMPARE)
    keys = COLUMN_KEY
    cols = keys + COLUMN_COMPARE
    s_cols = ", ".join(f"s.{c} AS s_{c}" for c in cols)
    t_cols = ", ".join(f"t.{c} AS t_{c}" for c in cols)
    on = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    out_keys = ", ".join(f"CASE WHEN s_present THEN s_{k} ELSE t_{k} END AS {k}" for k in keys)
    out_cmp = ", ".join(
        f"CASE WHEN action IN ('insert', 'update') THEN s_{c} ELSE t_{c} END AS {c}"
        for c in COLUMN_COMPARE)
    return f"""
WITH s AS (SELECT * EXCLUDE (row_data_source), true AS present FROM ({COLUMN_INVENTORY_SQL})),
scope AS (SELECT DISTINCT server_name, name AS database_name FROM cat_databases),
t AS (SELECT cs.*, true AS present, sc.server_name IS NOT NULL AS in_scope
      FROM column_state cs LEFT JOIN scope sc
        ON cs.server_name = sc.server_name AND cs.database_name = sc.database_name),
j AS (SELECT {s_cols}, {t_cols}, s.present AS s_present, t.present AS t_present, t.in_scope
      FROM s FULL OUTER JOIN t ON {on}),
a AS (SELECT *, CASE
        WHEN s_present AND t_present AND ({diff}) THEN 'update'
        WHEN s_present AND t_present THEN 'unchanged'
        WHEN s_present THEN 'insert'
        WHEN in_scope THEN 'delete'
        ELSE 'protected' END AS action
      FROM j)
SELECT {out_keys}, {out_cmp}, action FROM a
"""


COLUMN_MERGE_PLAN_SQL = _merge_sql(False)
COLUMN_MERGE_PLAN_NULL_SAFE_SQL = _merge_sql(True)

COLUMN_MERGE_SYNC_SQL = (f"SELECT * EXCLUDE (action) FROM ({COLUMN_MERGE_PLAN_SQL}) "
                         "WHERE action <> 'delete'")
COLUMN_MERGE_SYNC_NULL_SAFE_SQL = (
    f"SELECT * EXCLUDE (action) FROM ({COLUMN_MERGE_PLAN_NULL_SAFE_SQL}) "
    "WHERE action <> 'delete'")

COLUMN_MERGE_COUNTS_SQL = f"""
WITH a(action) AS (VALUES ('insert'), ('update'), ('unchanged'), ('delete'), ('protected'))
SELECT a.action, count(p.action) AS row_count
FROM a LEFT JOIN ({COLUMN_MERGE_PLAN_SQL}) p ON p.action = a.action
GROUP BY a.action
"""

SCHEMA_DRIFT_SUMMARY_SQL = f"""
SELECT server_name, database_name,
       count(*) FILTER (WHERE action = 'insert') AS added,
       count(*) FILTER (WHERE action = 'update') AS changed,
       count(*) FILTER (WHERE action = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE action = 'delete') AS dropped,
       count(*) FILTER (WHERE action = 'protected') AS stale
FROM ({COLUMN_MERGE_PLAN_NULL_SAFE_SQL}) GROUP BY ALL
"""

COLUMN_CHANGE_REPORT_SQL = f"""
WITH s AS ({COLUMN_INVENTORY_SQL}),
j AS (SELECT s.server_name, s.database_name, s.table_schema, s.table_name, s.column_name,
             {", ".join(f"s.{c} AS s_{c}, t.{c} AS t_{c}" for c in COLUMN_COMPARE)}
      FROM s JOIN column_state t
        ON {" AND ".join(f"s.{k} = t.{k}" for k in COLUMN_KEY)})
{" UNION ALL ".join(
    f"SELECT server_name, database_name, table_schema, table_name, column_name, "
    f"'{c}' AS attribute, CAST(t_{c} AS VARCHAR) AS old_value, "
    f"CAST(s_{c} AS VARCHAR) AS new_value FROM j WHERE s_{c} IS DISTINCT FROM t_{c}"
    for c in COLUMN_COMPARE)}
"""

SERVER_REGISTRATION_SQL = """
WITH r AS (SELECT DISTINCT server_name FROM column_state)
SELECT server_name, 'SQL Server' AS server_type FROM r
UNION ALL
SELECT DISTINCT server_name, 'SQL Server' FROM cat_databases
WHERE server_name NOT IN (SELECT server_name FROM r)
"""

DATABASE_DELETE_MISSING_SQL = """
WITH st AS (SELECT DISTINCT server_name, database_name FROM column_state)
SELECT st.server_name, st.database_name FROM st
WHERE NOT (st.server_name IN (SELECT server_name FROM cat_databases)
           AND NOT EXISTS (SELECT 1 FROM cat_databases d
                           WHERE d.server_name = st.server_name AND d.name = st.database_name))
"""

DATABASE_INSERT_MISSING_SQL = """
WITH inv AS (
  SELECT server_name, name AS database_name,
         CAST(min(create_date) AS DATE) AS database_create_date,
         CASE WHEN count(ct_retention_days) > 0 THEN 'Y' ELSE 'N' END AS change_tracking_enabled
  FROM cat_databases GROUP BY server_name, name)
SELECT inv.*, 'N' AS flag_1, 'N' AS flag_2 FROM inv
WHERE NOT EXISTS (SELECT 1 FROM column_state cs
                  WHERE cs.server_name = inv.server_name AND cs.database_name = inv.database_name)
"""

STAGE_RELOAD_SQL = COLUMN_INVENTORY_SQL

HISTORY_TABLE_CREATE_SQL = "SELECT * FROM column_history"


def extract_completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per server, what a refresh would delete because its extract is missing or empty.

    Counts stored tables of extracted databases that the table extract lacks, and lists the
    stored databases the extract lacks as well as those it lists without any table.
    """
    registry, databases, tables, extract, extracted_tables = (
        read_table(spark, folder, name) for name in (
            "server_registry", "database_state", "table_state", "cat_databases", "cat_tables"))
    pair = ["server_name", "database_name"]
    listed = extract.select("server_name", F.col("name").alias("database_name")).distinct()
    present = (extracted_tables.filter(fold("table_type").isin("base table", "view"))
               .select("server_name", F.col("table_catalog").alias("database_name"),
                       "table_schema", "table_name").distinct())
    stored = tables.join(listed, pair, "left_semi")
    missing = databases.select(*pair).distinct().join(listed, pair, "left_anti")
    emptied = stored.select(*pair).distinct().join(present, pair, "left_anti")
    at_risk = stored.join(present, [*pair, "table_schema", "table_name"], "left_anti")

    def names(rows, column):
        return rows.groupBy("server_name").agg(
            F.sort_array(F.collect_list("database_name")).alias(column))

    servers = reduce(DataFrame.union, [t.select("server_name") for t in (
        registry, databases, tables, extract, extracted_tables)]).distinct()
    flags = [t.select("server_name").distinct().withColumn(name, F.lit(True))
             for t, name in ((registry, "registered"), (extract, "extracted"))]
    parts = [*flags, names(missing, "missing_databases"), names(emptied, "emptied_databases"),
             at_risk.groupBy("server_name").agg(F.count("*").alias("tables_at_risk"))]
    joined = reduce(lambda a, b: a.join(b, "server_name", "left"), parts, servers)
    none = F.array().cast("array<string>")
    return joined.select(
        "server_name", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("registered", "extracted")],
        *[F.coalesce(c, none).alias(c) for c in ("missing_databases", "emptied_databases")],
        F.coalesce("tables_at_risk", F.lit(0)).cast("long").alias("tables_at_risk"))


EXTRACT_COMPLETENESS_CHECK_SQL = """
WITH listed AS (SELECT DISTINCT server_name, name AS database_name FROM cat_databases),
present AS (SELECT DISTINCT server_name, table_catalog AS database_name, table_schema, table_name
            FROM cat_tables WHERE lower(rtrim(table_type)) IN ('base table', 'view')),
stored AS (SELECT t.* FROM table_state t SEMI JOIN listed USING (server_name, database_name)),
servers AS (SELECT server_name FROM server_registry UNION SELECT server_name FROM database_state
            UNION SELECT server_name FROM table_state UNION SELECT server_name FROM cat_databases
            UNION SELECT server_name FROM cat_tables)
SELECT server_name,
  server_name IN (SELECT server_name FROM server_registry) AS registered,
  server_name IN (SELECT server_name FROM cat_databases) AS extracted,
  coalesce((SELECT list(DISTINCT d.database_name ORDER BY d.database_name) FROM database_state d
            WHERE d.server_name = s.server_name AND NOT EXISTS (SELECT 1 FROM listed l
              WHERE l.server_name = d.server_name AND l.database_name = d.database_name)), [])
    AS missing_databases,
  coalesce((SELECT list(DISTINCT t.database_name ORDER BY t.database_name) FROM stored t
            WHERE t.server_name = s.server_name AND NOT EXISTS (SELECT 1 FROM present p
              WHERE p.server_name = t.server_name AND p.database_name = t.database_name)), [])
    AS emptied_databases,
  (SELECT count(*) FROM stored t WHERE t.server_name = s.server_name AND NOT EXISTS (
     SELECT 1 FROM present p WHERE p.server_name = t.server_name
       AND p.database_name = t.database_name AND p.table_schema = t.table_schema
       AND p.table_name = t.table_name)) AS tables_at_risk
FROM servers s
"""
