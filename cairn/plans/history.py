"""Column history queries: version merges, expiry, new keys, point-in-time views, checks.

The history is ``column_history``; the current state is ``column_state``; the staged
extract is the column inventory of the catalog extract tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import history as ops
from cairn.plans.catalog import COLUMN_INVENTORY_SQL, column_inventory
from cairn.plans.state import COLUMN_COMPARE
from cairn.session import new_run_folder
from cairn.sources.store import TableStore
from cairn.sources.tables import COLUMN_KEY, TABLE_KEY, read_table

TRACKED = ["is_nullable", "data_type", "char_max_length"]
OVERWRITTEN = ["ordinal_position", "primary_key"]
REFRESH_DAY = "2026-01-02"


def merge_column_history(history: DataFrame, staged: DataFrame, as_of) -> DataFrame:
    """Versioned merge of staged columns: type, length and nullability changes version a
    column; position and key-flag changes overwrite the open version."""
    return ops.scd_merge(history, staged, COLUMN_KEY, TRACKED, OVERWRITTEN, as_of,
                         "column_sk")


def column_scd_merge(spark: SparkSession, folder: str, as_of: str = REFRESH_DAY) -> DataFrame:
    """The whole column history after merging the column extract into it."""
    store = TableStore(spark, new_run_folder(spark, "column_scd_merge"))
    merged = merge_column_history(read_table(spark, folder, "column_history"),
                                  column_inventory(spark, folder), as_of)
    store.write("column_history", merged)
    return store.read("column_history")


def column_expire_missing(spark: SparkSession, folder: str,
                          as_of: str = REFRESH_DAY) -> DataFrame:
    """The whole column history with versions of vanished columns closed."""
    store = TableStore(spark, new_run_folder(spark, "column_expire_missing"))
    store.write("column_history", ops.expire_missing(
        read_table(spark, folder, "column_history"),
        read_table(spark, folder, "column_state"), COLUMN_KEY, as_of))
    return store.read("column_history")


COLUMN_EXPIRE_MISSING_SQL = f"""
SELECT column_sk, h.server_name, h.database_name, h.table_schema, h.table_name,
       h.column_name, h.ordinal_position, h.is_nullable, h.data_type, h.char_max_length,
       h.primary_key, h.row_is_current, h.row_effective_date,
       CASE WHEN gone THEN DATE '{REFRESH_DAY}' ELSE h.row_expiration_date END
         AS row_expiration_date,
       h.row_insert_date,
       CASE WHEN gone THEN DATE '{REFRESH_DAY}' ELSE h.row_update_date END AS row_update_date
FROM (SELECT h.*, h.row_expiration_date = DATE '9999-12-31'
             AND h.server_name IS NOT NULL AND h.database_name IS NOT NULL
             AND h.table_schema IS NOT NULL AND h.table_name IS NOT NULL
             AND h.column_name IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM column_state s
                             WHERE s.server_name = h.server_name
                               AND s.database_name = h.database_name
                               AND s.table_schema = h.table_schema
                               AND s.table_name = h.table_name
                               AND s.column_name = h.column_name) AS gone
      FROM column_history h) h
"""


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New dense surrogate keys for extracted columns that have no history yet."""
    return ops.surrogate_keys(column_inventory(spark, folder),
                              read_table(spark, folder, "column_history"), COLUMN_KEY,
                              "column_sk")


SURROGATE_KEYS_SQL = f"""
WITH s AS (SELECT DISTINCT server_name, database_name, table_schema, table_name, column_name
           FROM ({COLUMN_INVENTORY_SQL})),
n AS (SELECT * FROM s WHERE NOT EXISTS (
        SELECT 1 FROM column_history h
        WHERE h.server_name = s.server_name AND h.database_name = s.database_name
          AND h.table_schema = s.table_schema AND h.table_name = s.table_name
          AND h.column_name = s.column_name))
SELECT server_name, database_name, table_schema, table_name, column_name,
       (SELECT coalesce(max(column_sk), 0) FROM column_history)
         + row_number() OVER (ORDER BY server_name, database_name, table_schema,
                                       table_name, column_name) AS column_sk
FROM n
"""


def history_as_of(spark: SparkSession, folder: str, day: str = "2025-06-30") -> DataFrame:
    """The column catalog as it stood on ``day``."""
    rows = ops.as_of(read_table(spark, folder, "column_history"), day)
    return rows.select("column_sk", *COLUMN_KEY, *COLUMN_COMPARE)


HISTORY_AS_OF_SQL = """
SELECT column_sk, server_name, database_name, table_schema, table_name, column_name,
       ordinal_position, is_nullable, data_type, char_max_length, primary_key
FROM column_history
WHERE row_effective_date <= DATE '2025-06-30' AND DATE '2025-06-30' < row_expiration_date
"""


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the column history with structural problems."""
    return ops.integrity_problems(read_table(spark, folder, "column_history"), COLUMN_KEY)


HISTORY_INTEGRITY_CHECK_SQL = """
WITH h AS (SELECT * FROM column_history
           WHERE server_name IS NOT NULL AND database_name IS NOT NULL
             AND table_schema IS NOT NULL AND table_name IS NOT NULL
             AND column_name IS NOT NULL),
o AS (SELECT server_name, database_name, table_schema, table_name, column_name,
             'multiple_open' AS problem, count(*) AS n_rows
      FROM h WHERE row_expiration_date = DATE '9999-12-31' GROUP BY ALL HAVING count(*) >= 2),
v AS (SELECT server_name, database_name, table_schema, table_name, column_name,
             'overlap' AS problem, count(*) AS n_rows
      FROM h a WHERE EXISTS (
        SELECT 1 FROM h b
        WHERE b.column_sk <> a.column_sk AND b.server_name = a.server_name
          AND b.database_name = a.database_name AND b.table_schema = a.table_schema
          AND b.table_name = a.table_name AND b.column_name = a.column_name
          AND greatest(a.row_effective_date, b.row_effective_date)
              < least(a.row_expiration_date, b.row_expiration_date))
      GROUP BY ALL),
f AS (SELECT server_name, database_name, table_schema, table_name, column_name,
             'flag_mismatch' AS problem, count(*) AS n_rows
      FROM h WHERE (row_is_current = 'Y' AND row_expiration_date <> DATE '9999-12-31')
                OR (row_is_current = 'N' AND row_expiration_date = DATE '9999-12-31')
      GROUP BY ALL)
SELECT * FROM o UNION ALL SELECT * FROM v UNION ALL SELECT * FROM f
"""


def state_history_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Disagreements between the column current state and the open history versions."""
    return ops.reconcile(read_table(spark, folder, "column_state"),
                         read_table(spark, folder, "column_history"), COLUMN_KEY,
                         COLUMN_COMPARE)


STATE_HISTORY_RECONCILE_SQL = """
WITH o AS (SELECT * FROM column_history WHERE row_expiration_date = DATE '9999-12-31'),
j AS (SELECT s.server_name AS s1, s.database_name AS s2, s.table_schema AS s3,
             s.table_name AS s4, s.column_name AS s5,
             o.server_name AS h1, o.database_name AS h2, o.table_schema AS h3,
             o.table_name AS h4, o.column_name AS h5,
             s.server_name IS NOT NULL OR s.database_name IS NOT NULL
               OR s.column_name IS NOT NULL OR s.table_name IS NOT NULL
               OR s.ordinal_position IS NOT NULL AS st,
             o.column_sk IS NOT NULL AS hi,
             s.ordinal_position IS DISTINCT FROM o.ordinal_position
               OR s.is_nullable IS DISTINCT FROM o.is_nullable
               OR s.data_type IS DISTINCT FROM o.data_type
               OR s.char_max_length IS DISTINCT FROM o.char_max_length
               OR s.primary_key IS DISTINCT FROM o.primary_key AS diff
      FROM column_state s FULL OUTER JOIN o
        ON s.server_name = o.server_name AND s.database_name = o.database_name
       AND s.table_schema = o.table_schema AND s.table_name = o.table_name
       AND s.column_name = o.column_name)
SELECT DISTINCT
  CASE WHEN st THEN s1 ELSE h1 END AS server_name,
  CASE WHEN st THEN s2 ELSE h2 END AS database_name,
  CASE WHEN st THEN s3 ELSE h3 END AS table_schema,
  CASE WHEN st THEN s4 ELSE h4 END AS table_name,
  CASE WHEN st THEN s5 ELSE h5 END AS column_name,
  CASE WHEN NOT hi THEN 'state_only' WHEN NOT st THEN 'history_only' ELSE 'differs' END
    AS finding
FROM j WHERE NOT hi OR NOT st OR diff
"""


def column_churn_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Column versions opened and closed per database and month, to see where schemas
    change most and how retention of history grows."""
    return ops.churn_by_month(read_table(spark, folder, "column_history"),
                              ["server_name", "database_name"])


COLUMN_CHURN_BY_MONTH_SQL = """
WITH e AS (SELECT server_name, database_name, date_trunc('month', row_effective_date) AS month,
                  1 AS o, 0 AS c FROM column_history
           UNION ALL
           SELECT server_name, database_name, date_trunc('month', row_expiration_date), 0, 1
           FROM column_history WHERE row_expiration_date <> DATE '9999-12-31')
SELECT server_name, database_name, CAST(month AS DATE) AS month,
       sum(o)::BIGINT AS versions_opened, sum(c)::BIGINT AS versions_closed
FROM e GROUP BY ALL
"""


def history_repair(spark: SparkSession, folder: str, as_of: str = REFRESH_DAY,
                   store: TableStore | None = None) -> DataFrame:
    """Repair the dated histories of columns and tables; returns the column history."""
    store = store or TableStore(spark, new_run_folder(spark, "history_repair"))
    for name, keys, sk in (("table_history", TABLE_KEY, "table_sk"),
                           ("column_history", COLUMN_KEY, "column_sk")):
        store.write(name, ops.repaired(read_table(spark, folder, name), keys, sk, as_of))
    return store.read("column_history")


HISTORY_REPAIR_SQL = f"""
WITH n AS (SELECT *, lead(row_effective_date) OVER (
             PARTITION BY server_name, database_name, table_schema, table_name, column_name
             ORDER BY row_effective_date, row_expiration_date, column_sk) AS next FROM column_history),
e AS (SELECT *, CASE WHEN next < row_expiration_date THEN next ELSE row_expiration_date END AS ends
      FROM n),
f AS (SELECT *, CASE WHEN ends = DATE '9999-12-31' THEN 'Y' ELSE 'N' END AS flag FROM e)
SELECT * EXCLUDE (next, ends, flag) REPLACE (
  ends AS row_expiration_date, flag AS row_is_current,
  CASE WHEN ends <> row_expiration_date OR flag IS DISTINCT FROM row_is_current
       THEN DATE '{REFRESH_DAY}' ELSE row_update_date END AS row_update_date)
FROM f
"""
