"""Declared schemas of the tables the jobs read and write, and readers for them.

Every input is read by name from a folder of Parquet tables (``<folder>/<name>.parquet``).
Reads declare nothing beyond what Parquet carries, so column pruning and filter pushdown
reach the scan; ``read_declared`` additionally checks a table against its declared
schema and fails on a missing column or a column of another type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
D, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "cat_databases": _schema(("server_name", S), ("database_id", I), ("name", S),
                             ("create_date", TS), ("collation_name", S),
                             ("state_desc", S), ("ct_retention_days", I)),
    "cat_tables": _schema(("server_name", S), ("table_catalog", S), ("table_schema", S),
                          ("table_name", S), ("table_type", S)),
    "cat_columns": _schema(("server_name", S), ("table_catalog", S), ("table_schema", S),
                           ("table_name", S), ("column_name", S), ("ordinal_position", I),
                           ("is_nullable", S), ("data_type", S),
                           ("character_maximum_length", I), ("is_identity", B)),
    "cat_constraints": _schema(("server_name", S), ("table_catalog", S),
                               ("table_schema", S), ("table_name", S),
                               ("constraint_name", S), ("constraint_type", S)),
    "cat_key_usage": _schema(("server_name", S), ("table_catalog", S), ("table_schema", S),
                             ("table_name", S), ("column_name", S), ("constraint_name", S)),
}

# Natural keys of the catalog views: a row with a NULL in one of them cannot be placed.
CATALOG_KEYS: dict[str, list[str]] = {
    "cat_databases": ["server_name", "database_id"],
    "cat_tables": ["server_name", "table_catalog", "table_schema", "table_name"],
    "cat_columns": ["server_name", "table_catalog", "table_schema", "table_name",
                    "column_name"],
    "cat_constraints": ["server_name", "table_catalog", "table_schema", "table_name",
                        "constraint_name"],
    "cat_key_usage": ["server_name", "table_catalog", "table_schema", "table_name",
                      "constraint_name", "column_name"],
}

COLUMN_KEY = ["server_name", "database_name", "table_schema", "table_name", "column_name"]
TABLE_KEY = ["server_name", "database_name", "table_schema", "table_name"]

COLUMN_STATE_SCHEMA = _schema(
    ("server_name", S), ("database_name", S), ("table_schema", S), ("table_name", S),
    ("column_name", S), ("ordinal_position", I), ("is_nullable", S), ("data_type", S),
    ("char_max_length", I), ("primary_key", S))

COLUMN_HISTORY_SCHEMA = _schema(
    ("column_sk", L), *[(f.name, f.dataType) for f in COLUMN_STATE_SCHEMA.fields],
    ("row_is_current", S), ("row_effective_date", D), ("row_expiration_date", D),
    ("row_insert_date", D), ("row_update_date", D))

TABLE_STATE_SCHEMA = _schema(
    ("server_name", S), ("database_name", S), ("table_schema", S), ("table_name", S),
    ("table_type", S), ("has_identity", S), ("has_primary_key", S),
    ("enable_change_tracking", S))

TABLE_HISTORY_SCHEMA = _schema(
    ("table_sk", L), ("server_name", S), ("database_name", S), ("table_schema", S),
    ("table_name", S), ("table_type", S), ("has_identity", S), ("has_primary_key", S),
    ("row_is_current", S), ("row_effective_date", D), ("row_expiration_date", D),
    ("row_insert_date", D), ("row_update_date", D))

DATABASE_STATE_SCHEMA = _schema(
    ("server_name", S), ("database_name", S), ("database_create_date", D),
    ("change_tracking_enabled", S), ("flag_1", S), ("flag_2", S))

SERVER_REGISTRY_SCHEMA = _schema(("server_name", S), ("server_type", S))

REPO_FILE_SCHEMA = _schema(
    ("full_name", S), ("base_name", S), ("extension", S), ("last_write_time", TS),
    ("length", L), ("contents", S), ("loaded_at", TS))

PROJECT_CELL_SCHEMA = _schema(
    ("project_name", S), ("full_name", S), ("cell_name", S), ("sequence_number", I),
    ("parallel_executions", I))

RUN_LOG_SCHEMA = _schema(
    ("log_id", L), ("log_database", S), ("logged_at", TS), ("category", S),
    ("project_name", S), ("package_name", S), ("execution_id", L), ("status", S),
    ("duration_ms", L), ("message", S))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has every declared column with its declared type.

    Returns the declared columns in declared order; extra columns are dropped.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df.select([f.name for f in declared.fields])


def read_declared(spark: SparkSession, folder: str, name: str,
                  declared: T.StructType) -> DataFrame:
    """Read a table and enforce its declared schema."""
    return check_schema(read_table(spark, folder, name), declared, name)
