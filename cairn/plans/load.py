"""Loading per-server catalog exports into staging with declared schemas.

Every view is read and checked against its declared schema (a missing column or a column
of another type fails the job before anything is staged). Rows with a NULL key part, or
an invalid nullability flag, go to a quarantine tagged with the view; the rest are staged
once each. A summary per view is counted from the written tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import all_not_null
from cairn.session import new_run_folder
from cairn.sources.store import TableStore
from cairn.sources.tables import CATALOG_KEYS, CATALOG_SCHEMAS, read_declared


def row_problems(view: str) -> F.Column:
    """Why a row of ``view`` cannot be staged, or NULL when it can."""
    bad_key = ~all_not_null(CATALOG_KEYS[view])
    reason = F.when(bad_key, F.lit("null_key"))
    if view == "cat_columns":
        reason = reason.when(~F.coalesce(F.col("is_nullable").isin("YES", "NO"), F.lit(False)),
                             F.lit("bad_is_nullable"))
    return reason


def load_catalog_snapshot(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Validate and stage every catalog view; returns (view, rows_read, rows_staged,
    rows_quarantined)."""
    frames = {view: read_declared(spark, folder, view, schema)
              for view, schema in CATALOG_SCHEMAS.items()}
    summaries = []
    for view, df in frames.items():
        tagged = df.withColumn("_reason", row_problems(view))
        store.write(f"stg_{view}", tagged.filter(F.col("_reason").isNull())
                    .drop("_reason").distinct())
        store.write(f"quarantine_{view}", tagged.filter(F.col("_reason").isNotNull())
                    .select(F.lit(view).alias("view"),
                            F.col("_reason").alias("reason"),
                            F.to_json(F.struct(*df.columns)).alias("row")))
        read = df.groupBy().agg(F.count(F.lit(1)).alias("rows_read"))
        staged = store.read(f"stg_{view}").groupBy().agg(F.count(F.lit(1)).alias("rows_staged"))
        held = (store.read(f"quarantine_{view}").groupBy()
                .agg(F.count(F.lit(1)).alias("rows_quarantined")))
        summaries.append(read.crossJoin(staged).crossJoin(held)
                         .select(F.lit(view).alias("view"), "rows_read", "rows_staged",
                                 "rows_quarantined"))
    return reduce(DataFrame.unionByName, summaries)


def catalog_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the five catalog extract tables and stage their distinct rows."""
    store = TableStore(spark, new_run_folder(spark, "catalog_snapshot_load"))
    return load_catalog_snapshot(spark, folder, store)


def _keys_ok(view: str) -> str:
    keys = " AND ".join(f"{k} IS NOT NULL" for k in CATALOG_KEYS[view])
    if view == "cat_columns":
        keys += " AND coalesce(is_nullable IN ('YES', 'NO'), false)"
    return keys


CATALOG_SNAPSHOT_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{v}' AS view, (SELECT count(*) FROM {v}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {v} WHERE {_keys_ok(v)})) AS rows_staged, "
    f"(SELECT count(*) FROM {v} WHERE NOT ({_keys_ok(v)})) AS rows_quarantined"
    for v in CATALOG_SCHEMAS)
