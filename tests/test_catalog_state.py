import pytest

from pyspark.sql import functions as F

from cairn.plans import catalog, state
from oracle import assert_same

CASES = [
    (catalog.database_inventory, catalog.DATABASE_INVENTORY_SQL),
    (catalog.table_inventory, catalog.TABLE_INVENTORY_SQL),
    (catalog.column_inventory, catalog.COLUMN_INVENTORY_SQL),
    (catalog.column_inventory_qualified, catalog.COLUMN_INVENTORY_QUALIFIED_SQL),
    (catalog.backup_file_plan, catalog.BACKUP_FILE_PLAN_SQL),
    (state.extract_completeness_check, state.EXTRACT_COMPLETENESS_CHECK_SQL),
    (catalog.orphan_columns, catalog.ORPHAN_COLUMNS_SQL),
    (catalog.primary_key_coverage, catalog.PRIMARY_KEY_COVERAGE_SQL),
    (catalog.case_insensitive_collisions, catalog.CASE_INSENSITIVE_COLLISIONS_SQL),
    (state.column_merge_sync, state.COLUMN_MERGE_SYNC_SQL),
    (state.column_merge_sync_null_safe, state.COLUMN_MERGE_SYNC_NULL_SAFE_SQL),
    (state.column_merge_counts, state.COLUMN_MERGE_COUNTS_SQL),
    (state.schema_drift_summary, state.SCHEMA_DRIFT_SUMMARY_SQL),
    (state.column_change_report, state.COLUMN_CHANGE_REPORT_SQL),
    (state.server_registration, state.SERVER_REGISTRATION_SQL),
    (state.database_delete_missing, state.DATABASE_DELETE_MISSING_SQL),
    (state.database_insert_missing, state.DATABASE_INSERT_MISSING_SQL),
    (state.stage_reload, state.STAGE_RELOAD_SQL),
    (state.history_table_create, state.HISTORY_TABLE_CREATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, query, sql, scale):
    from conftest import data_dir
    folder = data_dir(scale)
    assert_same(query(spark, folder), folder, sql)


def test_approx_distinct_columns(spark, medium):
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{medium}/cat_columns.parquet").groupBy(
        "data_type").agg(F.countDistinct(F.struct(
            "server_name", "table_catalog", "table_schema", "table_name", "column_name"))
        ).collect()}
    got = {r[0]: r[1] for r in catalog.approx_distinct_columns(spark, medium).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= (0.05 * n if n >= 1000 else 0) for k, n in exact.items())
