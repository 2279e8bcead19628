"""Catalog inventories: databases, tables and columns of every server as flat rows.

The inputs are the catalog views of many servers unioned together, so every join carries
the server and database (catalog) as well as the object names. Repeated extract rows
collapse to one. Names compare exactly; only catalog literals such as constraint and
table types are folded, because servers spell them in different cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.columns import bool_flag, fold

TABLE4 = ["server_name", "table_catalog", "table_schema", "table_name"]
COLUMN5 = TABLE4 + ["column_name"]


def database_inventory(databases: DataFrame, tracked=None,
                       source_label: str = "Metadata Refresh") -> DataFrame:
    """One row per (server, database) with its creation date and change-tracking flag.

    ``tracked`` is a boolean column that marks change-tracked databases; by default a
    database is tracked when it carries a change-tracking retention.
    """
    tracked = F.col("ct_retention_days").isNotNull() if tracked is None else tracked
    return (databases
            .select("server_name", F.col("name").alias("database_name"),
                    F.col("create_date").cast("date").alias("database_create_date"),
                    tracked.alias("_tracked"))
            .groupBy("server_name", "database_name")
            .agg(F.min("database_create_date").alias("database_create_date"),
                 F.max("_tracked").alias("_tracked"))
            .select("server_name", "database_name", "database_create_date",
                    bool_flag("_tracked").alias("change_tracking_enabled"),
                    F.lit(source_label).alias("row_data_source")))


def table_inventory(tables: DataFrame, columns: DataFrame, constraints: DataFrame,
                    types=("base table", "view"), type_length: int = 32) -> DataFrame:
    """One row per base table or view with identity and primary-key flags.

    Tables known only from the column extract are not listed: the table view decides
    which objects exist.
    """
    listed = (tables.filter(fold("table_type").isin(*types))
              .groupBy(*TABLE4)
              .agg(F.min(F.substring("table_type", 1, type_length)).alias("table_type")))
    identity = (columns.filter(F.col("is_identity")).select(*TABLE4).distinct()
                .withColumn("_identity", F.lit(True)))
    keyed = (constraints.filter(fold("constraint_type") == "primary key")
             .select(*TABLE4).distinct().withColumn("_keyed", F.lit(True)))
    return (listed.join(identity, TABLE4, "left").join(keyed, TABLE4, "left")
            .select("server_name", F.col("table_catalog").alias("database_name"),
                    "table_schema", "table_name", "table_type",
                    bool_flag("_identity").alias("has_identity"),
                    bool_flag("_keyed").alias("has_primary_key"),
                    F.lit("SQL").alias("row_data_source")))


def primary_key_columns(columns: DataFrame, constraints: DataFrame, usage: DataFrame,
                        qualified: bool = False) -> DataFrame:
    """Distinct column keys (server, catalog, schema, table, column) in a primary key.

    A column belongs to a key when its own table has a primary-key constraint and a
    constraint-usage row of that constraint names the column. Unqualified matching, as
    the catalog query of a single database does it, joins usage rows by constraint name
    within the database only, so tables sharing a constraint name flag each other's
    same-named columns. ``qualified`` also requires the usage row's schema and table.

    Each column is first paired with its own table's key constraints (a handful per
    table), then checked against usage by name, so a constraint name shared by many
    tables never pairs every such table with every usage row.
    """
    keys = (constraints.filter(fold("constraint_type") == "primary key")
            .select(*TABLE4, "constraint_name").distinct())
    candidates = columns.select(*COLUMN5).distinct().join(keys, TABLE4)
    on = ["server_name", "table_catalog", "constraint_name", "column_name"]
    if qualified:
        on = on + ["table_schema", "table_name"]
    used = usage.select(*on).distinct()
    return candidates.join(used, on, "left_semi").select(*COLUMN5).distinct()


def column_inventory(columns: DataFrame, constraints: DataFrame, usage: DataFrame,
                     qualified: bool = False, nullable_length: int = 3) -> DataFrame:
    """One row per column with position, nullability, type, length and key flag."""
    listed = columns.select(
        *COLUMN5, "ordinal_position",
        F.substring("is_nullable", 1, nullable_length).alias("is_nullable"),
        "data_type", F.col("character_maximum_length").alias("char_max_length")
    ).dropDuplicates(COLUMN5)
    keyed = (primary_key_columns(listed.select(*COLUMN5), constraints, usage, qualified)
             .withColumn("_keyed", F.lit(True)))
    return (listed.join(keyed, COLUMN5, "left")
            .select("server_name", F.col("table_catalog").alias("database_name"),
                    "table_schema", "table_name", "column_name", "ordinal_position",
                    "is_nullable", "data_type", "char_max_length",
                    bool_flag("_keyed").alias("primary_key"),
                    F.lit("SQL").alias("row_data_source")))


def orphan_columns(columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Tables present in the column extract but absent from the table extract."""
    return (columns.select(*TABLE4, "column_name").distinct()
            .join(tables.select(*TABLE4).distinct(), TABLE4, "left_anti")
            .groupBy(*TABLE4).agg(F.count("*").alias("n_columns")))


def primary_key_coverage(inventory: DataFrame) -> DataFrame:
    """Per database: base tables, those with a key, those with identity but no key."""
    base = inventory.filter(fold("table_type") == "base table")
    keyed = F.col("has_primary_key") == "Y"
    return (base.groupBy("server_name", "database_name")
            .agg(F.count("*").alias("base_tables"),
                 F.count(F.when(keyed, 1)).alias("with_primary_key"),
                 F.count(F.when((F.col("has_identity") == "Y") & ~keyed, 1))
                 .alias("identity_without_key")))


def case_insensitive_collisions(tables: DataFrame) -> DataFrame:
    """Schema-qualified table names of one database that collide when case is ignored."""
    names = tables.select("server_name", "table_catalog", "table_schema",
                          "table_name").distinct()
    return (names
            .groupBy("server_name", "table_catalog",
                     F.lower("table_schema").alias("folded_schema"),
                     F.lower("table_name").alias("folded_table"))
            .agg(F.count("*").alias("n_spellings"),
                 F.sort_array(F.collect_list(
                     F.concat_ws(".", "table_schema", "table_name"))).alias("spellings"))
            .filter(F.col("n_spellings") >= 2))


def distinct_columns_by_type(columns: DataFrame) -> DataFrame:
    """Estimated number of distinct columns per data type.

    A theta sketch per type combines map-side and takes one pass. It keeps up to 2^14
    hashes, so smaller counts are exact and larger ones are off by about one percent.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(*COLUMN5), 14)
    return columns.groupBy("data_type").agg(
        F.theta_sketch_estimate(sketch).cast("long").alias("distinct_columns"))


def backup_plan(databases: DataFrame, folder: str, exclude=("tempdb",),
                suffix: str = ".BAK", separator: str = "\\") -> DataFrame:
    """One backup file per (server, database), skipping excluded names (any case)."""
    return (databases.select("server_name", F.col("name").alias("database_name"))
            .filter(~F.lower("database_name").isin(*[e.lower() for e in exclude]))
            .distinct()
            .withColumn("backup_file",
                        F.concat(F.lit(folder + separator), F.col("database_name"),
                                 F.lit(suffix))))
