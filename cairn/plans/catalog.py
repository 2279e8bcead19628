"""Catalog reports over the fleet's catalog extracts.

Each function takes a Spark session and the folder holding the extract tables
(``cat_databases``, ``cat_tables``, ``cat_columns``, ``cat_constraints``,
``cat_key_usage``) and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over tables of those names; the test suite runs them in DuckDB as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import catalog as ops
from cairn.sources.tables import read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def database_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every database of every server with creation date and change-tracking flag."""
    return ops.database_inventory(_t(spark, folder, "cat_databases"))


DATABASE_INVENTORY_SQL = """
SELECT server_name, name AS database_name,
       CAST(min(create_date) AS DATE) AS database_create_date,
       CASE WHEN count(ct_retention_days) > 0 THEN 'Y' ELSE 'N' END AS change_tracking_enabled,
       'Metadata Refresh' AS row_data_source
FROM cat_databases GROUP BY server_name, name
"""


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every base table and view with identity and primary-key flags."""
    return ops.table_inventory(_t(spark, folder, "cat_tables"),
                               _t(spark, folder, "cat_columns"),
                               _t(spark, folder, "cat_constraints"))


TABLE_INVENTORY_SQL = """
WITH t AS (
  SELECT server_name, table_catalog, table_schema, table_name,
         min(substr(table_type, 1, 32)) AS table_type
  FROM cat_tables WHERE lower(rtrim(table_type)) IN ('base table', 'view')
  GROUP BY ALL),
i AS (SELECT DISTINCT server_name, table_catalog, table_schema, table_name
      FROM cat_columns WHERE is_identity),
k AS (SELECT DISTINCT server_name, table_catalog, table_schema, table_name
      FROM cat_constraints WHERE lower(rtrim(constraint_type)) = 'primary key')
SELECT t.server_name, t.table_catalog AS database_name, t.table_schema, t.table_name,
       t.table_type,
       CASE WHEN i.server_name IS NULL THEN 'N' ELSE 'Y' END AS has_identity,
       CASE WHEN k.server_name IS NULL THEN 'N' ELSE 'Y' END AS has_primary_key,
       'SQL' AS row_data_source
FROM t
LEFT JOIN i USING (server_name, table_catalog, table_schema, table_name)
LEFT JOIN k USING (server_name, table_catalog, table_schema, table_name)
"""


def column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every column, its key flag matched by constraint name within the database."""
    return ops.column_inventory(_t(spark, folder, "cat_columns"),
                                _t(spark, folder, "cat_constraints"),
                                _t(spark, folder, "cat_key_usage"))


def column_inventory_qualified(spark: SparkSession, folder: str) -> DataFrame:
    """Every column, its key flag matched by the constraint's full table identity."""
    return ops.column_inventory(_t(spark, folder, "cat_columns"),
                                _t(spark, folder, "cat_constraints"),
                                _t(spark, folder, "cat_key_usage"), qualified=True)


_COLUMN_INVENTORY_TEMPLATE = """
WITH cols AS (
  SELECT DISTINCT server_name, table_catalog, table_schema, table_name, column_name,
         ordinal_position, substr(is_nullable, 1, 3) AS is_nullable, data_type,
         character_maximum_length AS char_max_length
  FROM cat_columns),
pk AS (
  SELECT DISTINCT c.server_name, c.table_catalog, c.table_schema, c.table_name, u.column_name
  FROM cat_constraints c JOIN cat_key_usage u
    ON c.server_name = u.server_name AND c.table_catalog = u.table_catalog
   AND c.constraint_name = u.constraint_name {extra}
  WHERE lower(rtrim(c.constraint_type)) = 'primary key')
SELECT cols.server_name, cols.table_catalog AS database_name, cols.table_schema,
       cols.table_name, cols.column_name, cols.ordinal_position, cols.is_nullable,
       cols.data_type, cols.char_max_length,
       CASE WHEN pk.column_name IS NULL THEN 'N' ELSE 'Y' END AS primary_key,
       'SQL' AS row_data_source
FROM cols LEFT JOIN pk
  ON cols.server_name = pk.server_name AND cols.table_catalog = pk.table_catalog
 AND cols.table_schema = pk.table_schema AND cols.table_name = pk.table_name
 AND cols.column_name = pk.column_name
"""

COLUMN_INVENTORY_SQL = _COLUMN_INVENTORY_TEMPLATE.format(extra="")
COLUMN_INVENTORY_QUALIFIED_SQL = _COLUMN_INVENTORY_TEMPLATE.format(
    extra="AND c.table_schema = u.table_schema AND c.table_name = u.table_name")


def backup_file_plan(spark: SparkSession, folder: str,
                     backup_folder: str = "D:\\db backup") -> DataFrame:
    """The backup file each database (but tempdb) is written to."""
    return ops.backup_plan(_t(spark, folder, "cat_databases"), backup_folder)


BACKUP_FILE_PLAN_SQL = r"""
SELECT DISTINCT server_name, name AS database_name,
       'D:\db backup' || '\' || name || '.BAK' AS backup_file
FROM cat_databases WHERE lower(name) <> 'tempdb'
"""


def orphan_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Tables the column extract lists but the table extract lacks."""
    return ops.orphan_columns(_t(spark, folder, "cat_columns"), _t(spark, folder, "cat_tables"))


ORPHAN_COLUMNS_SQL = """
SELECT c.server_name, c.table_catalog, c.table_schema, c.table_name,
       count(DISTINCT c.column_name) AS n_columns
FROM cat_columns c
WHERE NOT EXISTS (SELECT 1 FROM cat_tables t
                  WHERE t.server_name = c.server_name AND t.table_catalog = c.table_catalog
                    AND t.table_schema = c.table_schema AND t.table_name = c.table_name)
GROUP BY ALL
"""


def primary_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per database: base tables, keyed tables, identity tables without a key."""
    return ops.primary_key_coverage(table_inventory(spark, folder))


PRIMARY_KEY_COVERAGE_SQL = f"""
WITH inv AS ({TABLE_INVENTORY_SQL})
SELECT server_name, database_name, count(*) AS base_tables,
       count(*) FILTER (WHERE has_primary_key = 'Y') AS with_primary_key,
       count(*) FILTER (WHERE has_identity = 'Y' AND has_primary_key = 'N')
         AS identity_without_key
FROM inv WHERE lower(rtrim(table_type)) = 'base table'
GROUP BY ALL
"""


def case_insensitive_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Table names of one database that differ only in case."""
    return ops.case_insensitive_collisions(_t(spark, folder, "cat_tables"))


CASE_INSENSITIVE_COLLISIONS_SQL = """
WITH n AS (SELECT DISTINCT server_name, table_catalog, table_schema, table_name FROM cat_tables)
SELECT server_name, table_catalog, lower(table_schema) AS folded_schema,
       lower(table_name) AS folded_table, count(*) AS n_spellings,
       list_sort(list(table_schema || '.' || table_name)) AS spellings
FROM n GROUP BY ALL HAVING count(*) >= 2
"""


def approx_distinct_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct columns per data type across the fleet."""
    return ops.distinct_columns_by_type(_t(spark, folder, "cat_columns"))
