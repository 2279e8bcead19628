"""Run-log streams: exactly-once copies, hourly counts and execution summaries.

Log files are read with Structured Streaming's file source, so a stream picks up new
files as they land and a restart from the checkpoint resumes after the last committed
micro-batch. No watermark drops late rows: duplicates are removed with state keyed on
``log_id`` (kept in RocksDB by ``build_session``, so it can outgrow memory), and
aggregates are kept in state and upserted, absolute values replacing the previous ones,
into a result table. Upserts are idempotent, so a micro-batch replayed after a failure leaves
the same table. Result tables are partitioned along time (weeks, or blocks of execution ids), so
a micro-batch of recent rows replaces only recent partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.functions.columns import normalized_category
from cairn.streaming.tables import FoldedTable, upsert_batches


def file_stream(spark: SparkSession, path: str, schema,
                files_per_batch: int | None = None) -> DataFrame:
    """A streaming frame over the Parquet files matching ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly ``<folder>/<name>.parquet``, usable as a stream source."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def distinct_log_rows(stream: DataFrame) -> DataFrame:
    """One copy of every log row, whatever its time or arrival order."""
    return stream.dropDuplicates(["log_id"])


def run_dedup(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Stream distinct log rows into a Parquet sink until the source is drained.

    The file sink records each committed micro-batch, so a restart from ``checkpoint``
    neither repeats nor loses rows.
    """
    run_until_drained(distinct_log_rows(stream).writeStream.format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())


def hour_of(ts: str):
    """The hour a time-zone-free timestamp falls in, itself without time zone."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Distinct log rows per database, project, hour and normalized category."""
    timed = stream.filter(F.col("logged_at").isNotNull())
    return (distinct_log_rows(timed)
            .groupBy("log_database", "project_name",
                     hour_of("logged_at").alias("hour_start"),
                     normalized_category("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


HOURLY_KEYS = ["log_database", "project_name", "hour_start", "category"]


def run_hourly_counts(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Maintain the hourly count table in ``folder`` from the stream until drained."""
    counts = hourly_counts(stream)
    table = FoldedTable(stream.sparkSession, folder, counts.schema,
                        F.to_date(F.date_trunc("week", "hour_start")))
    run_until_drained(counts.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(upsert_batches(table, HOURLY_KEYS))
         .trigger(availableNow=True).start())
    return table.read()


def execution_summaries(stream: DataFrame) -> DataFrame:
    """Per execution: names and status of its last row, times, counts and totals."""
    last = F.max_by(F.struct("project_name", "package_name", "log_database", "status"),
                    "log_id")
    return (distinct_log_rows(stream).groupBy("execution_id")
            .agg(last.alias("_last"), F.min("logged_at").alias("first_at"),
                 F.max("logged_at").alias("last_at"), F.count(F.lit(1)).alias("n_rows"),
                 F.sum("duration_ms").alias("total_duration_ms"),
                 F.count(F.when(normalized_category("category") == "error", 1))
                 .alias("n_errors"))
            .select("execution_id", "_last.project_name", "_last.package_name",
                    "_last.log_database", "first_at", "last_at", "n_rows",
                    F.col("_last.status").alias("final_status"), "total_duration_ms",
                    "n_errors"))


def run_execution_summaries(stream: DataFrame, folder: str, checkpoint: str,
                            block: int = 1_000_000) -> DataFrame:
    """Maintain the per-execution summary table in ``folder`` until the stream drains.

    ``block`` execution ids in a row are stored together.
    """
    summaries = execution_summaries(stream)
    table = FoldedTable(stream.sparkSession, folder, summaries.schema,
                        F.floor(F.col("execution_id") / block))
    run_until_drained(summaries.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(upsert_batches(table, ["execution_id"]))
         .trigger(availableNow=True).start())
    return table.read()
