"""Project queries over project definitions (``project_cells``, ``projects``) and the
staged repository files (``repo_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import starts_with_ignoring_case
from cairn.operators import documents as docs
from cairn.operators import projects as ops
from cairn.operators.sync import changed_tables, literal_rows
from cairn.plans.state import staged_columns
from cairn.session import new_run_folder
from cairn.sources.store import TableStore
from cairn.sources.tables import PROJECT_CELL_SCHEMA, read_table

FAMILY = "Catalog Refresh"
NO_CONCURRENT_RUN_RULE = 3

# New definition rows of the refresh family, by column name.
REFRESH_DEFINITION = [
    {"project_name": "Catalog Refresh", "full_name": "ops\\content\\refresh.ipynb",
     "cell_name": "Merge current state", "sequence_number": 100, "parallel_executions": None},
    {"project_name": "Catalog Refresh", "full_name": "ops\\content\\refresh.ipynb",
     "cell_name": "Register source", "sequence_number": 200, "parallel_executions": 2},
]

# Definition rows appended for the snapshot project, by column name.
SNAPSHOT_DEFINITION = [
    {"project_name": "Nightly Snapshot", "full_name": "ops\\content\\snapshot.ipynb",
     "cell_name": "Export snapshot", "sequence_number": 100, "parallel_executions": None},
    {"project_name": "Nightly Snapshot", "full_name": "ops\\content\\copy.sql",
     "cell_name": "Copy extracts", "sequence_number": 200, "parallel_executions": None},
]


def _inputs(spark, folder):
    return read_table(spark, folder, "project_cells"), read_table(spark, folder, "projects")


def latest_cells(spark: SparkSession, folder: str) -> DataFrame:
    return docs.all_cells(docs.latest_files(read_table(spark, folder, "repo_files")))


def deployed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the versions deployed before the last load: per path, its latest row
    loaded before the greatest load time."""
    files = read_table(spark, folder, "repo_files")
    return docs.all_cells(docs.latest_files(files, before=docs.last_batch(files)))


def resolution(spark: SparkSession, folder: str) -> DataFrame:
    cells, projects = _inputs(spark, folder)
    return ops.resolve_references(cells, projects, latest_cells(spark, folder))


def project_import(spark: SparkSession, folder: str) -> DataFrame:
    """Every project's references resolved to the latest ingested cells."""
    return resolution(spark, folder).drop("connection")


def unresolved_cell_references(spark: SparkSession, folder: str) -> DataFrame:
    """References to a missing file or a missing cell."""
    return ops.unresolved_references(resolution(spark, folder), latest_cells(spark, folder))


def impact_check(spark: SparkSession, folder: str) -> DataFrame:
    """How importing the latest files would change each project's objects."""
    cells, projects = _inputs(spark, folder)
    deployed = ops.resolve_references(cells, projects, deployed_cells(spark, folder))
    return ops.impact_check(resolution(spark, folder), deployed)


def parameter_impact_check(spark: SparkSession, folder: str) -> DataFrame:
    """How importing the latest files would change each project's parameters and defaults."""
    definitions, projects = _inputs(spark, folder)
    incoming, deployed = (
        ops.project_parameters(ops.resolve_references(definitions, projects, cells), cells)
        for cells in (latest_cells(spark, folder), deployed_cells(spark, folder)))
    return ops.parameter_impact(incoming, deployed)


def connection_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Cells, files and projects per connection named in cell metadata."""
    return ops.connection_usage(latest_cells(spark, folder), resolution(spark, folder))


def project_dependency_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of projects linked by shared files or shared connections."""
    cells, _ = _inputs(spark, folder)
    files = cells.select("project_name", F.concat(F.lit("file:"), "full_name").alias("resource"))
    conns = (resolution(spark, folder).filter(F.col("resolved") & F.col("connection").isNotNull())
             .select("project_name", F.concat(F.lit("connection:"), "connection")
                     .alias("resource")))
    return ops.dependency_groups(files.unionByName(conns))


def peer_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """One no-concurrent-run constraint row per project of the refresh family."""
    return ops.peer_constraints(read_table(spark, folder, "projects"), FAMILY,
                                NO_CONCURRENT_RUN_RULE)


def project_cell_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Project definitions with the refresh family's rows replaced by a new definition."""
    store = TableStore(spark, new_run_folder(spark, "project_cell_replace"))
    store.write("project_cells", read_table(spark, folder, "project_cells"))
    new_rows = literal_rows(spark, REFRESH_DEFINITION, PROJECT_CELL_SCHEMA)
    store.write("project_cells", ops.replace_project_cells(store.read("project_cells"),
                                                           new_rows, FAMILY))
    return store.read("project_cells")


def project_cells_append(spark: SparkSession, folder: str) -> DataFrame:
    """Project definitions with the snapshot project's rows appended by column name."""
    store = TableStore(spark, new_run_folder(spark, "project_cells_append"))
    store.write("project_cells", read_table(spark, folder, "project_cells"))
    rows = literal_rows(spark, SNAPSHOT_DEFINITION, PROJECT_CELL_SCHEMA)
    store.append("project_cells", rows.select(*reversed(rows.columns)))
    return store.read("project_cells")


PROJECT_CELL_REPLACE_SQL = r"""
SELECT * FROM project_cells
WHERE NOT coalesce(starts_with(lower(project_name), 'catalog refresh'), false)
UNION ALL SELECT 'Catalog Refresh', 'ops\content\refresh.ipynb', 'Merge current state', 100, NULL
UNION ALL SELECT 'Catalog Refresh', 'ops\content\refresh.ipynb', 'Register source', 200, 2
"""

PROJECT_CELLS_APPEND_SQL = r"""
SELECT * FROM project_cells
UNION ALL SELECT 'Nightly Snapshot', 'ops\content\snapshot.ipynb', 'Export snapshot', 100, NULL
UNION ALL SELECT 'Nightly Snapshot', 'ops\content\copy.sql', 'Copy extracts', 200, NULL
"""


def import_packages(store: TableStore, packages: DataFrame) -> DataFrame:
    """Replace the stored packages of every project in ``packages``; others stay."""
    if store.exists("packages"):
        imported = packages.select(F.col("project_name").alias("_imported")).distinct()
        packages = store.read("packages").join(
            imported, F.col("project_name").eqNullSafe(F.col("_imported")),
            "left_anti").unionByName(packages)
    store.write("packages", packages)
    return store.read("packages")


def project_setup(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Define, check and import every project; returns the package table.

    Each project's definition is replaced by its distinct rows, the impact of the import
    is written as a report before anything is imported, and each imported project's
    packages replace its earlier packages only. Unresolved references are imported as
    unresolved and also written to their own report. ``store`` may hold packages already;
    without it the table is new.
    """
    store = store or TableStore(spark, new_run_folder(spark, "project_setup"))
    cells_def, projects = _inputs(spark, folder)
    store.write("project_cells", cells_def.distinct())
    definitions = store.read("project_cells")
    latest = latest_cells(spark, folder)
    # every report reads the resolution back, so the notebooks are parsed once for it
    store.write("resolution", ops.resolve_references(definitions, projects, latest))
    incoming = store.read("resolution")
    deployed = ops.resolve_references(definitions, projects, deployed_cells(spark, folder))
    store.write("impact_report", ops.impact_check(incoming, deployed))
    store.write("unresolved_report", ops.unresolved_references(incoming, latest))
    return import_packages(store, incoming.drop("connection"))


def project_redeploy(spark: SparkSession, folder: str, family: str = FAMILY) -> DataFrame:
    """The package table after one family of projects is imported anew from the latest
    files, on top of all projects as deployed from the files before the last load."""
    store = TableStore(spark, new_run_folder(spark, "project_redeploy"))
    cells_def, projects = _inputs(spark, folder)
    import_packages(store, ops.project_import(cells_def, projects, deployed_cells(spark, folder)))
    chosen = cells_def.where(starts_with_ignoring_case("project_name", family))
    return import_packages(store, ops.project_import(chosen, projects,
                                                     latest_cells(spark, folder)))


def schema_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Projects whose code names tables that the new column extract changes."""
    changed = changed_tables(read_table(spark, folder, "column_state"),
                             staged_columns(spark, folder))
    cells_def, projects = _inputs(spark, folder)
    cells = latest_cells(spark, folder)
    return ops.changed_table_users(ops.project_import(cells_def, projects, cells), cells, changed)
