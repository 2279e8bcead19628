"""The catalog metadata refresh: extracts to staging to current state to history.

``stage``             overwrite the three staging tables from the extracts
``register_servers``  add extracted servers the registry lacks
``load_databases``    delete vanished databases of extracted servers, insert new ones
``merge_tables``      scoped three-way merge of staged tables into the table state
``history_tables``    versioned merge of staged tables into the table history, closing
                      versions whose table left the table state
``merge_columns``     scoped three-way merge of staged columns into the column state
``history_columns``   the same for the column history

After staging, the server, database, table and column branches are independent and run at
the same time, so that one branch's small jobs fill the gaps of another's.

Every table is written as a new committed version, so a run stopped after any step
leaves each table with its old or its new contents, and running again from the start
converges to the result of one uninterrupted run: every step is idempotent on its own
output. Row counts of each step are observed while its table is written and committed
with the run; a rerun on the same extracts counts zero everywhere.

All servers are refreshed in one job: extracts of every server are unioned, and each
merge's delete scope is the set of (server, database) pairs the database extract lists.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import is_open, run_date
from cairn.operators import catalog as cat
from cairn.operators import history as hist
from cairn.operators import sync
from cairn.plans.state import COLUMN_COMPARE, COLUMN_MERGE_SYNC_SQL, extract_scope
from cairn.plans.history import OVERWRITTEN, TRACKED
from cairn.session import new_run_folder
from cairn.sources.partitions import ServerTables, add_partitions
from cairn.sources.store import TableStore
from cairn.sources.tables import (COLUMN_HISTORY_SCHEMA, COLUMN_KEY, COLUMN_STATE_SCHEMA,
                                  DATABASE_STATE_SCHEMA, SERVER_REGISTRY_SCHEMA, TABLE_KEY,
                                  TABLE_HISTORY_SCHEMA, TABLE_STATE_SCHEMA, read_table,
                                  table_path)

STEPS = ["stage", "register_servers", "load_databases", "merge_tables", "history_tables",
         "merge_columns", "history_columns"]
TABLE_COMPARE = ["table_type", "has_identity", "has_primary_key"]
TABLE_TRACKED = ["table_type"]
TABLE_OVERWRITTEN = ["has_identity", "has_primary_key"]
VERSION_ACTIONS = ["opened", "closed", "overwritten", "expired"]
# Stored tables a refresh starts from: name in the store, table of the folder, schema.
STORED = {"dim_server": ("server_registry", SERVER_REGISTRY_SCHEMA),
          "dim_database": ("database_state", DATABASE_STATE_SCHEMA),
          "dim_table": ("table_state", TABLE_STATE_SCHEMA),
          "dim_column": ("column_state", COLUMN_STATE_SCHEMA),
          "dim_table_history": ("table_history", TABLE_HISTORY_SCHEMA),
          "dim_column_history": ("column_history", COLUMN_HISTORY_SCHEMA)}
# Histories and their surrogate keys. Closed versions lie in a table of their own, to which a
# refresh only adds.
HISTORY_KEYS = {"dim_table_history": "table_sk", "dim_column_history": "column_sk"}
CLOSED = "_closed"
EXTRACTS = ["cat_databases", "cat_tables", "cat_columns", "cat_constraints", "cat_key_usage"]


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in EXTRACTS}


def _table(store: TableStore | ServerTables, name: str) -> DataFrame:
    """The rows of a stored table; of a history its open versions, or its closed ones if the
    name ends in ``CLOSED``."""
    history = name.removesuffix(CLOSED)
    rows = (store.read(name) if store.exists(name)
            else store.spark.createDataFrame([], STORED[history][1]))
    if history not in HISTORY_KEYS:
        return rows
    opened = F.coalesce(is_open(), F.lit(False))
    return rows.where(opened if name == history else ~opened)


def whole_history(store: TableStore | ServerTables, name: str) -> DataFrame:
    """All versions of a stored history, open and closed."""
    return _table(store, name).unionByName(_table(store, name + CLOSED))


def _write_history(store, name: str, plan: DataFrame, step: str) -> list[tuple]:
    """Make ``plan`` the open versions of a history and add those that it closes to the
    closed ones, whose files stay as they are.

    Closed versions are added before the open ones are replaced, and only if they are not
    there, so a run that stops in between can be repeated.
    """
    merged = f"{name}_merged"
    counts = _write_counted(store, merged, plan, step, VERSION_ACTIONS, column="_action")
    closed = store.read(merged).where(~F.coalesce(is_open(), F.lit(False)))
    key = HISTORY_KEYS[name]
    if not closed.isEmpty():
        there = _table(store, name + CLOSED).select(key)
        store.append(name + CLOSED, closed.join(there, key, "left_anti"))
    store.promote(merged, name)
    return counts


def _highest_key(store, name: str) -> DataFrame:
    """All surrogate keys of a history, also those of servers that this run leaves alone."""
    return whole_history(getattr(store, "fleet", store), name).select(HISTORY_KEYS[name])


def in_parallel(spark: SparkSession, jobs: list) -> list:
    """Run functions that start Spark jobs at the same time; returns their results."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in started]


def _write_counted(store: TableStore, name: str, plan: DataFrame, step: str,
                   actions: list[str], column: str = "action") -> list[tuple]:
    """Write ``plan`` (minus its action column and deleted rows) as table ``name``,
    counting each action while the table is written."""
    seen = Observation(f"{step}-{name}")
    metrics = [F.count(F.when(F.col(column) == a, 1)).alias(a) for a in actions]
    rows = plan.observe(seen, *metrics)
    if column == "action":
        rows = rows.filter(F.col(column) != "delete")
    store.write(name, rows.drop(column))
    got = seen.get
    return [(step, a, int(got.get(a, 0))) for a in actions]


def _register_servers(store, extracts, as_of, server_type):
    registry = _table(store, "dim_server")
    seen = (extracts["cat_databases"].select("server_name").distinct()
            .withColumn("server_type", F.lit(server_type)))
    new = sync.insert_if_absent(registry, seen, ["server_name"])
    plan = (registry.withColumn("action", F.lit("unchanged"))
            .unionByName(new.withColumn("action", F.lit("insert"))))
    return _write_counted(store, "dim_server", plan, "register_servers", ["insert"])


def _load_databases(store, extracts, as_of, server_type):
    staged = store.read("stg_dim_database")
    state = _table(store, "dim_database")
    keys = ["server_name", "database_name"]
    kept = sync.delete_missing(state, staged, keys,
                               scope_keys=extracts["cat_databases"].select("server_name"))
    new = sync.insert_missing(state, staged, keys, {"flag_1": "N", "flag_2": "N"})
    plan = (kept.withColumn("action", F.lit("unchanged"))
            .unionByName(new.withColumn("action", F.lit("insert"))))
    return _write_counted(store, "dim_database", plan, "load_databases", ["insert"])


def _merge_tables(store, extracts, as_of, server_type):
    plan = sync.merge_plan(_table(store, "dim_table"),
                           store.read("stg_dim_table").drop("row_data_source"), TABLE_KEY,
                           TABLE_COMPARE, scope=extract_scope(extracts["cat_databases"]),
                           defaults={"enable_change_tracking": "N"})
    return _write_counted(store, "dim_table", plan, "merge_tables", sync.CHANGES)


def _merge_columns(store, extracts, as_of, server_type):
    plan = sync.merge_plan(_table(store, "dim_column"),
                           store.read("stg_dim_column").drop("row_data_source"), COLUMN_KEY,
                           COLUMN_COMPARE, scope=extract_scope(extracts["cat_databases"]))
    return _write_counted(store, "dim_column", plan, "merge_columns", sync.CHANGES)


def _outside(state: DataFrame, extracts) -> DataFrame:
    """State rows of databases that the extracts do not cover. All others are staged rows."""
    return state.join(extract_scope(extracts["cat_databases"]),
                      ["server_name", "database_name"], "left_anti")


def _history_tables(store, extracts, as_of, server_type):
    name = "dim_table_history"
    plan = hist.scd_merge(_table(store, name), store.read("stg_dim_table"), TABLE_KEY,
                          TABLE_TRACKED, TABLE_OVERWRITTEN, as_of, "table_sk",
                          with_actions=True, key_floor=_highest_key(store, name),
                          current=_outside(store.read("dim_table"), extracts))
    return _write_history(store, name, plan, "history_tables")


def _history_columns(store, extracts, as_of, server_type):
    name = "dim_column_history"
    plan = hist.scd_merge(_table(store, name), store.read("stg_dim_column"), COLUMN_KEY,
                          TRACKED, OVERWRITTEN, as_of, "column_sk", with_actions=True,
                          key_floor=_highest_key(store, name),
                          current=_outside(store.read("dim_column"), extracts))
    return _write_history(store, name, plan, "history_columns")


BRANCHES = [{"merge_columns": _merge_columns, "history_columns": _history_columns},
            {"merge_tables": _merge_tables, "history_tables": _history_tables},
            {"load_databases": _load_databases}, {"register_servers": _register_servers}]


def run_refresh(spark: SparkSession, extracts: dict[str, DataFrame], store: TableStore,
                as_of, server_type: str = "SQL Server",
                stop_after: str | None = None) -> DataFrame:
    """Run the refresh over ``extracts`` against the tables in ``store``.

    Returns the per-step row counts (step, action, row_count), also committed to the
    store as ``refresh_counts``. ``stop_after`` leaves out the steps listed after the named
    one, leaving a partly refreshed store, as a stopped job would.
    """
    steps = STEPS[:STEPS.index(stop_after) + 1] if stop_after else STEPS
    staged = {
        "stg_dim_column": cat.column_inventory(
            extracts["cat_columns"], extracts["cat_constraints"], extracts["cat_key_usage"]),
        "stg_dim_table": cat.table_inventory(
            extracts["cat_tables"], extracts["cat_columns"], extracts["cat_constraints"]),
        "stg_dim_database": cat.database_inventory(extracts["cat_databases"])}
    in_parallel(spark, [lambda name=name, rows=rows: store.write(name, rows)
                        for name, rows in staged.items()])

    def run(branch):
        return [row for step, work in branch.items() if step in steps
                for row in work(store, extracts, as_of, server_type)]

    counts = in_parallel(spark, [lambda branch=branch: run(branch) for branch in BRANCHES])
    return _finish(store, [row for rows in counts for row in rows])


def _finish(store: TableStore, counts: list[tuple]) -> DataFrame:
    report = store.spark.createDataFrame(counts, "step string, action string, row_count long")
    store.write("refresh_counts", report)
    return store.read("refresh_counts")


def seed_store(store: TableStore, folder: str) -> None:
    """Register a folder's stored registry, state and history tables as the store's first
    versions, without copying them."""
    for name, (table, schema) in STORED.items():
        for part in (name, name + CLOSED) if name in HISTORY_KEYS else (name,):
            store.adopt(part, [table_path(folder, table)], schema)


def refresh_columns_ignoring_case(store: TableStore, extracts: dict[str, DataFrame],
                                  as_of) -> DataFrame:
    """Refresh column state and history from extracts that may spell names in another case.

    Database, schema, table and column names match when they differ only in case or trailing
    spaces; what is stored keeps its spelling. A name that several stored or several staged
    columns share that way is ambiguous: its stored rows stay as they are, and its staged rows
    go to the table ``quarantined_columns``. Returns the new column state.
    """
    names = COLUMN_KEY[1:]
    store.write("stg_dim_column", cat.column_inventory(
        extracts["cat_columns"], extracts["cat_constraints"],
        extracts["cat_key_usage"]).drop("row_data_source"))
    staged, stored = store.read("stg_dim_column"), _table(store, "dim_column")
    store.write("ambiguous_names", sync.ambiguous_keys([staged, stored], COLUMN_KEY, names)
                .select(*[F.col(form).cast("string").alias(key) for form, key in zip(
                    sync.match_columns(COLUMN_KEY, names), COLUMN_KEY)]))
    ambiguous = sync.with_match_columns(store.read("ambiguous_names"), names).select(
        sync.match_columns(COLUMN_KEY, names))
    clear, quarantined = sync.split_by_keys(staged, ambiguous, names)
    stored, kept = sync.split_by_keys(stored, ambiguous, names)
    history = hist.scd_merge(
        _table(store, "dim_column_history"), clear, COLUMN_KEY, TRACKED, OVERWRITTEN, as_of,
        "column_sk", with_actions=True,
        key_floor=_highest_key(store, "dim_column_history"), ignoring_case=names)
    state = sync.merged(sync.merge_plan(
        stored, clear, COLUMN_KEY, COLUMN_COMPARE, scope=extract_scope(extracts["cat_databases"]),
        check_duplicates=False, ignoring_case=names)).unionByName(kept)
    in_parallel(store.spark, [
        lambda: _write_history(store, "dim_column_history", history, "history_columns"),
        lambda: store.write("quarantined_columns", quarantined),
        lambda: store.write("dim_column", state)])
    return store.read("dim_column")


REFRESH_DAY = "2026-01-02"


def metadata_refresh(spark: SparkSession, folder: str, as_of: str = REFRESH_DAY) -> DataFrame:
    """Refresh the stored state and history tables from the catalog extracts of every
    server in ``folder``; returns the new column state."""
    store = TableStore(spark, new_run_folder(spark, "metadata_refresh"))
    seed_store(store, folder)
    run_refresh(spark, read_extracts(spark, folder), store, as_of)
    return store.read("dim_column")


def metadata_refresh_rerun(spark: SparkSession, folder: str, as_of: str = REFRESH_DAY,
                           stop_after: str | None = "merge_columns") -> DataFrame:
    """Run the refresh stopped after ``stop_after``, restart it, then run it once more
    on the same extracts; returns the last run's per-step counts (all zero)."""
    store = TableStore(spark, new_run_folder(spark, "metadata_refresh_rerun"))
    seed_store(store, folder)
    extracts = read_extracts(spark, folder)
    if stop_after:
        run_refresh(spark, extracts, store, as_of, stop_after=stop_after)
    run_refresh(spark, extracts, store, as_of)
    return run_refresh(spark, extracts, store, as_of)


STATE_AND_HISTORY = [name for name in STORED if name != "dim_server"]
RESTORED = STATE_AND_HISTORY + [name + CLOSED for name in HISTORY_KEYS]


def store_by_server(spark: SparkSession, folder: str, root: str) -> None:
    """Lay out a folder's stored registry, state and history tables by server below ``root``."""
    opened = F.coalesce(is_open(), F.lit(False))
    jobs = []
    for name, (table, _) in STORED.items():
        rows = read_table(spark, folder, table)
        parts = ({name: rows.where(opened), name + CLOSED: rows.where(~opened)}
                 if name in HISTORY_KEYS else {name: rows})
        jobs += [lambda part=part, rows=rows: add_partitions(
            rows, f"{root}/{part}", "server_name") for part, rows in parts.items()]
    in_parallel(spark, jobs)


def refresh_delivery(spark: SparkSession, root: str, delivery: dict[str, DataFrame],
                     as_of) -> ServerTables:
    """Refresh the tables below ``root``, stored by server, from the extracts of some servers.

    The servers are those that the delivered database extract names. Only their partitions are
    read and replaced. Returns the tables of the whole fleet.
    """
    servers = [r[0] for r in delivery["cat_databases"].select("server_name").distinct().collect()]
    stored = {part: schema for name, (_, schema) in STORED.items()
              for part in (name, name + CLOSED)}
    tables = ServerTables(spark, root, stored, servers)
    run_refresh(spark, delivery, tables, as_of)
    return tables.fleet


def restore_server(store: TableStore, server: str) -> None:
    """Replace one server's rows in the state and history tables by those of the backup."""
    mine = F.col("server_name") == server

    def restore(name):
        store.write(name, sync.replace_where(
            _table(store, name), store.read(f"backup_{name}").where(mine), mine))

    in_parallel(store.spark, [lambda name=name: restore(name) for name in RESTORED])


def server_restore(spark: SparkSession, folder: str, server: str = "dbsrv-hub",
                   as_of: str = REFRESH_DAY, store: TableStore | None = None) -> DataFrame:
    """Refresh all servers, then put one back as it was; returns the column state."""
    store = store or TableStore(spark, new_run_folder(spark, "server_restore"))
    seed_store(store, folder)
    in_parallel(spark, [lambda name=name: store.write(f"backup_{name}", _table(store, name))
                        for name in RESTORED])
    run_refresh(spark, read_extracts(spark, folder), store, as_of)
    restore_server(store, server)
    return store.read("dim_column")


SERVER_RESTORE_SQL = f"""
SELECT * FROM column_state WHERE server_name = 'dbsrv-hub'
UNION ALL SELECT * FROM ({COLUMN_MERGE_SYNC_SQL}) WHERE server_name <> 'dbsrv-hub'
"""


def remove_retired_databases(store: TableStore, databases: DataFrame, as_of) -> DataFrame:
    """Delete databases that an extracted server no longer lists from the state tables and
    close their history; returns what was deleted and closed per database."""
    key = ["server_name", "database_name"]
    states = ["dim_database", "dim_table", "dim_column"]
    known = reduce(DataFrame.union, [_table(store, name).select(*key) for name in states])
    store.write("retired_databases", known.distinct()
                .join(databases.select("server_name").distinct(), "server_name", "left_semi")
                .join(extract_scope(databases), key, "left_anti"))
    retired = store.read("retired_databases").select(
        *[F.col(c).alias(f"_{c}") for c in key], F.lit(True).alias("_retired"))
    same = (F.col("server_name") == F.col("_server_name")) & F.col("database_name").eqNullSafe(
        F.col("_database_name"))
    measures = {"dim_table": "tables_deleted", "dim_column": "columns_deleted",
                "dim_table_history": "table_versions_closed",
                "dim_column_history": "column_versions_closed"}
    counts = [store.read("retired_databases").select(*key, F.lit(None).cast("string").alias("what"))]
    plans = {}
    for name in STATE_AND_HISTORY:
        table = _table(store, name)
        rows = table.join(retired, same, "left")
        hit = F.coalesce("_retired", F.lit(False))
        if name in states:
            plans[name] = rows.where(~hit).select(table.columns)
        else:
            dates = {c: F.when(hit, run_date(as_of)).otherwise(F.col(c))
                     for c in (hist.EXPIRES, hist.UPDATED)}
            plans[name] = rows.withColumns(dates).select(
                *table.columns, F.when(hit, "expired").alias("_action"))
        if name in measures:
            counts.append(rows.where(hit).select(*key, F.lit(measures[name]).alias("what")))
    store.write("retired_report", reduce(DataFrame.unionByName, counts).groupBy(*key).agg(
        *[F.count(F.when(F.col("what") == m, 1)).alias(m) for m in measures.values()]))

    def save(name):
        if name in HISTORY_KEYS:
            _write_history(store, name, plans[name], "retire")
        else:
            store.write(name, plans[name])

    in_parallel(store.spark, [lambda name=name: save(name) for name in plans])
    return store.read("retired_report")


def retired_database_cleanup(spark: SparkSession, folder: str, as_of: str = REFRESH_DAY,
                             store: TableStore | None = None) -> DataFrame:
    """Remove databases that their server no longer has from the stored catalog."""
    store = store or TableStore(spark, new_run_folder(spark, "retired_database_cleanup"))
    seed_store(store, folder)
    return remove_retired_databases(store, read_table(spark, folder, "cat_databases"), as_of)


RETIRED_DATABASE_CLEANUP_SQL = """
WITH retired AS (
  SELECT server_name, database_name FROM database_state
  UNION SELECT server_name, database_name FROM table_state
  UNION SELECT server_name, database_name FROM column_state)
SELECT server_name, database_name,
  (SELECT count(*) FROM table_state t WHERE t.server_name = r.server_name
     AND t.database_name = r.database_name) AS tables_deleted,
  (SELECT count(*) FROM column_state t WHERE t.server_name = r.server_name
     AND t.database_name = r.database_name) AS columns_deleted,
  (SELECT count(*) FROM table_history t WHERE t.server_name = r.server_name
     AND t.database_name = r.database_name
     AND t.row_expiration_date = DATE '9999-12-31') AS table_versions_closed,
  (SELECT count(*) FROM column_history t WHERE t.server_name = r.server_name
     AND t.database_name = r.database_name
     AND t.row_expiration_date = DATE '9999-12-31') AS column_versions_closed
FROM retired r
WHERE EXISTS (SELECT 1 FROM cat_databases d WHERE d.server_name = r.server_name)
  AND NOT EXISTS (SELECT 1 FROM cat_databases d WHERE d.server_name = r.server_name
                  AND d.name = r.database_name)
"""
