"""Run-log queries: retention, cleanup, execution reports and log quality.

Inputs are ``run_log`` and ``retention_policy`` from a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import logs as ops
from cairn.session import new_run_folder
from cairn.sources.store import TableStore
from cairn.sources.tables import read_table

PURGE_AS_OF = "2026-01-01 00:00:00"
SPAN_END = "2026-01-01 00:00:00"
FAMILY = "Catalog Refresh"


def _log(spark, folder):
    return read_table(spark, folder, "run_log")


def _policy(spark, folder):
    return read_table(spark, folder, "retention_policy")


def log_retention_purge(spark: SparkSession, folder: str, as_of: str = PURGE_AS_OF) -> DataFrame:
    """Log rows kept under the retention policy."""
    return ops.retention_purge(_log(spark, folder), _policy(spark, folder), as_of)


_PURGE_FLAG = f"""
  EXISTS (SELECT 1 FROM retention_policy p
          WHERE p.log_database = l.log_database
            AND p.category = lower(regexp_replace(l.category, '^\\s+|\\s+$', '', 'g'))
            AND l.logged_at < TIMESTAMP '{PURGE_AS_OF}' - p.retention_days * INTERVAL 1 DAY)
"""

LOG_RETENTION_PURGE_SQL = f"SELECT * FROM run_log l WHERE NOT {_PURGE_FLAG}"


def log_retention_summary(spark: SparkSession, folder: str,
                          as_of: str = PURGE_AS_OF) -> DataFrame:
    """Purged and kept rows per database and category."""
    return ops.retention_summary(_log(spark, folder), _policy(spark, folder), as_of)


LOG_RETENTION_SUMMARY_SQL = f"""
WITH l AS (SELECT l.*, lower(regexp_replace(l.category, '^\\s+|\\s+$', '', 'g')) AS cat,
                  {_PURGE_FLAG} AS purged
           FROM run_log l)
SELECT l.log_database, l.cat AS category,
       (SELECT min(retention_days) FROM retention_policy p
        WHERE p.log_database = l.log_database AND p.category = l.cat) AS retention_days,
       count(*) FILTER (WHERE purged) AS purged, count(*) FILTER (WHERE NOT purged) AS kept
FROM l GROUP BY l.log_database, l.cat
"""


def log_cleanup(spark: SparkSession, folder: str, as_of: str = PURGE_AS_OF,
                store: TableStore | None = None) -> DataFrame:
    """Purge every log database in one job and write the kept rows as the new log.

    ``cleanup_report`` beside it has the purged and kept rows per log database.
    """
    store = store or TableStore(spark, new_run_folder(spark, "log_cleanup"))
    plan = ops.retention_plan(_log(spark, folder), _policy(spark, folder), as_of)
    store.write("run_log", plan.filter(~F.col("purged")).select(*ops.LOG_COLUMNS))
    store.write("cleanup_report", plan.groupBy("log_database").agg(
        F.count(F.when(F.col("purged"), 1)).alias("purged"),
        F.count(F.when(~F.col("purged"), 1)).alias("kept")))
    return store.read("run_log")


LOG_CLEANUP_SQL = LOG_RETENTION_PURGE_SQL


def log_partition_purge(spark: SparkSession, folder: str,
                        as_of: str = PURGE_AS_OF) -> DataFrame:
    """Kept rows of a log stored by database, category and day; expired days are not read."""
    stored = ops.store_by_day(_log(spark, folder), new_run_folder(spark, "log_by_day"))
    return ops.retained_by_day(stored, _policy(spark, folder), as_of)


LOG_PARTITION_PURGE_SQL = LOG_RETENTION_PURGE_SQL


def expired_log_days(spark: SparkSession, folder: str, as_of: str = PURGE_AS_OF) -> DataFrame:
    """Days of the stored log that retention removes, trims or keeps, with their rows."""
    stored = ops.store_by_day(_log(spark, folder), new_run_folder(spark, "log_by_day"))
    return ops.stored_days(stored, _policy(spark, folder), as_of)


EXPIRED_LOG_DAYS_SQL = f"""
WITH l AS (SELECT log_database, logged_at::DATE AS day,
                  nullif(lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')), '') AS category
           FROM run_log),
p AS (SELECT log_database, category,
             TIMESTAMP '{PURGE_AS_OF}' - min(retention_days) * INTERVAL 1 DAY AS cutoff
      FROM retention_policy GROUP BY ALL)
SELECT l.log_database, l.category, l.day, count(*) AS n_rows,
       CASE WHEN l.day < any_value(p.cutoff)::DATE THEN 'remove'
            WHEN l.day < any_value(p.cutoff) THEN 'trim' ELSE 'keep' END AS action
FROM l LEFT JOIN p ON p.log_database = l.log_database AND p.category = l.category
GROUP BY l.log_database, l.category, l.day
"""


def execution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per execution of the run log."""
    return ops.execution_summary(_log(spark, folder))


EXECUTION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log)
SELECT execution_id, arg_max(project_name, log_id) AS project_name,
       arg_max(package_name, log_id) AS package_name,
       arg_max(log_database, log_id) AS log_database,
       min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS n_rows,
       arg_max(status, log_id) AS final_status, sum(duration_ms) AS total_duration_ms,
       count(*) FILTER (WHERE lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) = 'error')
         AS n_errors
FROM d GROUP BY execution_id
"""


def project_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Executions, failures and failure rate per project."""
    return ops.failure_rates(execution_summary(spark, folder))


PROJECT_FAILURE_RATES_SQL = f"""
SELECT project_name, count(*) AS executions,
       count(*) FILTER (WHERE final_status = 'Failed') AS failed,
       (count(*) FILTER (WHERE final_status = 'Failed'))::DOUBLE / count(*) AS failure_rate
FROM ({EXECUTION_SUMMARY_SQL}) GROUP BY project_name
"""


def concurrent_run_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Executions of the no-concurrency family that overlapped another one."""
    return ops.overlapping_executions(execution_summary(spark, folder), FAMILY)


CONCURRENT_RUN_VIOLATIONS_SQL = f"""
WITH f AS (SELECT * FROM ({EXECUTION_SUMMARY_SQL})
           WHERE starts_with(lower(project_name), 'catalog refresh')
             AND first_at IS NOT NULL AND last_at IS NOT NULL)
SELECT a.execution_id, a.project_name, count(*) AS n_overlapping
FROM f a JOIN f b ON a.execution_id <> b.execution_id
 AND a.first_at <= b.last_at AND b.first_at <= a.last_at
GROUP BY a.execution_id, a.project_name
"""


def run_duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Executions more than three standard deviations slower than their project's mean."""
    return ops.duration_anomalies(execution_summary(spark, folder))


RUN_DURATION_ANOMALIES_SQL = f"""
WITH e AS (SELECT * FROM ({EXECUTION_SUMMARY_SQL}) WHERE total_duration_ms IS NOT NULL),
s AS (SELECT project_name, avg(total_duration_ms) AS mean_ms,
             stddev_samp(total_duration_ms) AS stddev_ms
      FROM e GROUP BY project_name HAVING count(*) >= 2)
SELECT e.execution_id, e.project_name, e.total_duration_ms, s.mean_ms, s.stddev_ms
FROM e JOIN s USING (project_name)
WHERE e.total_duration_ms > s.mean_ms + 3 * s.stddev_ms
"""


def log_quarantine(spark: SparkSession, folder: str, span_end: str = SPAN_END,
                   store: TableStore | None = None) -> DataFrame:
    """Validate log rows: write a quarantine and a clean copy; return the quarantine."""
    store = store or TableStore(spark, new_run_folder(spark, "log_quarantine"))
    log = _log(spark, folder)
    store.write("run_log_quarantine",
                ops.quarantine_reasons(ops.quarantine_checks(log, span_end)))
    store.write("run_log_clean", ops.clean_rows(log, store.read("run_log_quarantine")))
    return store.read("run_log_quarantine")


LOG_QUARANTINE_SQL = f"""
WITH c AS (SELECT log_id, count(*) AS copies,
                  count(*) FILTER (WHERE logged_at IS NULL) AS null_time,
                  count(*) FILTER (WHERE logged_at >= TIMESTAMP '{SPAN_END}') AS after_span,
                  count(*) FILTER (WHERE category IS NULL) AS null_category
           FROM run_log GROUP BY log_id)
SELECT log_id, 'null_time' AS reason, null_time AS n FROM c WHERE null_time > 0
UNION ALL SELECT log_id, 'after_span', after_span FROM c WHERE after_span > 0
UNION ALL SELECT log_id, 'null_category', null_category FROM c WHERE null_category > 0
UNION ALL SELECT log_id, 'repeated', copies - 1 FROM c WHERE copies > 1
"""


def duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of log row durations per project."""
    return ops.duration_quantiles(_log(spark, folder))


def top_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent error message shapes."""
    return ops.top_error_templates(_log(spark, folder), 20)


TOP_ERROR_MESSAGES_SQL = """
WITH e AS (SELECT DISTINCT log_id,
             regexp_replace(regexp_replace(regexp_replace(
               regexp_extract(message, '^([^\\r\\n]*)', 1),
               '\\[ref [^\\]]*\\]', '', 'g'), '[0-9]+', '#', 'g'),
               '^\\s+|\\s+$', '', 'g') AS template
           FROM run_log
           WHERE lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) = 'error'),
c AS (SELECT template, count(*) AS n FROM e GROUP BY template)
SELECT CAST(row_number() OVER (ORDER BY n DESC, template) AS INTEGER) AS rank, template, n
FROM c ORDER BY n DESC, template LIMIT 20
"""


def log_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows, executions and message characters per database and status."""
    return ops.volume_by_day(_log(spark, folder))


LOG_VOLUME_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log WHERE logged_at IS NOT NULL)
SELECT log_database, CAST(logged_at AS DATE) AS day, status, count(*) AS n_rows,
       count(DISTINCT execution_id) AS n_executions, sum(length(message)) AS message_chars
FROM d GROUP BY ALL
"""


LOG_DEDUP_SQL = "SELECT DISTINCT * FROM run_log"

LOG_HOURLY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log WHERE logged_at IS NOT NULL)
SELECT log_database, project_name, date_trunc('hour', logged_at) AS hour_start,
       lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, count(*) AS n_rows
FROM d GROUP BY ALL
"""
