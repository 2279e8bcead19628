"""Streaming queries over the log, file-load and catalog tables of a folder.

Each reads its table with the streaming file source (one micro-batch per file, or per
``files_per_batch`` files), runs until the source is drained, and returns the maintained
table read back. The checkpoint and result live in a fresh run folder unless one is given,
so calling again with the same folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.plans.history import OVERWRITTEN, REFRESH_DAY, TRACKED
from cairn.session import new_run_folder
from cairn.sources.tables import (CATALOG_SCHEMAS, REPO_FILE_SCHEMA, RUN_LOG_SCHEMA,
                                  read_table)
from cairn.streaming import files as file_streams
from cairn.streaming import logs as log_streams


def _run_folder(spark, label, run):
    return run or new_run_folder(spark, label)


def log_dedup_stream(spark: SparkSession, folder: str, run: str | None = None,
                     source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """One copy of every log row, streamed into a sink table."""
    run = _run_folder(spark, "log_dedup_stream", run)
    stream = log_streams.file_stream(spark, source or log_streams.table_glob(folder, "run_log"),
                                     RUN_LOG_SCHEMA, files_per_batch)
    log_streams.run_dedup(stream, f"{run}/sink", f"{run}/checkpoint")
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{run}/sink")


def log_hourly_counts_stream(spark: SparkSession, folder: str, run: str | None = None,
                             source: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Distinct log rows per database, project, hour and category, kept by a stream."""
    run = _run_folder(spark, "log_hourly_counts_stream", run)
    stream = log_streams.file_stream(spark, source or log_streams.table_glob(folder, "run_log"),
                                     RUN_LOG_SCHEMA, files_per_batch)
    return log_streams.run_hourly_counts(stream, f"{run}/counts", f"{run}/checkpoint")


def execution_summary_stream(spark: SparkSession, folder: str, run: str | None = None,
                             source: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per-execution summaries kept by a stream over the run log."""
    run = _run_folder(spark, "execution_summary_stream", run)
    stream = log_streams.file_stream(spark, source or log_streams.table_glob(folder, "run_log"),
                                     RUN_LOG_SCHEMA, files_per_batch)
    return log_streams.run_execution_summaries(stream, f"{run}/summaries", f"{run}/checkpoint")


def file_stream_ingest(spark: SparkSession, folder: str, run: str | None = None,
                       source: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """The file table at the latest load of every path, kept by a stream of loads."""
    run = _run_folder(spark, "file_stream_ingest", run)
    stream = log_streams.file_stream(spark, source or log_streams.table_glob(folder, "repo_files"),
                                     REPO_FILE_SCHEMA, files_per_batch)
    return file_streams.run_file_ingest(stream, f"{run}/files", f"{run}/checkpoint")


def catalog_history_stream(spark: SparkSession, folder: str, run: str | None = None,
                           source: str | None = None, files_per_batch: int | None = None,
                           as_of: str = REFRESH_DAY) -> DataFrame:
    """The column history with column extracts applied as they arrive."""
    run = _run_folder(spark, "catalog_history_stream", run)
    stream = log_streams.file_stream(
        spark, source or log_streams.table_glob(folder, "cat_columns"),
        CATALOG_SCHEMAS["cat_columns"], files_per_batch)
    return file_streams.run_catalog_history(
        stream, read_table(spark, folder, "column_history"), f"{run}/column_history",
        f"{run}/checkpoint", read_table(spark, folder, "cat_constraints"),
        read_table(spark, folder, "cat_key_usage"), as_of, TRACKED, OVERWRITTEN)
