"""Run-log maintenance and reports: retention, execution summaries, quality checks.

Log rows may be repeated (copies share a ``log_id``), arrive late, or carry NULL times
and categories. Reports that count rows first collapse copies by ``log_id``; the
collapse shuffles on (``execution_id`` or the report key, ``log_id``), which spreads even
an execution or project holding a large share of the log over many tasks, and the
report aggregate that follows combines map-side before its own shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.columns import normalized_category, starts_with_ignoring_case, trim_space
from cairn.operators.ordering import running_totals
from cairn.session import checkpointed

LOG_COLUMNS = ["log_id", "log_database", "logged_at", "category", "project_name",
               "package_name", "execution_id", "status", "duration_ms", "message"]
PARTITION = ["stored_database", "stored_category", "stored_day"]
MOST_RULES = 200


def retention_plan(log: DataFrame, policy: DataFrame, as_of: str) -> DataFrame:
    """Log rows with ``_category`` (normalized), ``retention_days`` and ``purged``.

    A row is purged when a policy of its database and normalized category exists and the
    row is older than ``as_of`` minus the policy's days, strictly. Rows without a time,
    a category or a policy are kept. Policies are folded to one row per database and
    category (the shortest retention decides), so a log row never fans out.
    """
    rules = (policy.groupBy(F.col("log_database").alias("_p_db"),
                            F.col("category").alias("_p_cat"))
             .agg(F.min("retention_days").alias("retention_days")))
    tagged = log.withColumn("_category", normalized_category("category"))
    j = tagged.join(rules, (F.col("log_database") == F.col("_p_db")) &
                    (F.col("_category") == F.col("_p_cat")), "left")
    purged = F.coalesce(F.col("logged_at") < _cutoff(as_of), F.lit(False))
    return j.withColumn("purged", purged).drop("_p_db", "_p_cat")


def retention_purge(log: DataFrame, policy: DataFrame, as_of: str) -> DataFrame:
    """The kept log rows, every copy kept as often as it occurs."""
    return (retention_plan(log, policy, as_of).filter(~F.col("purged"))
            .select(*log.columns))


def retention_summary(log: DataFrame, policy: DataFrame, as_of: str) -> DataFrame:
    """Purged and kept rows per database and normalized category."""
    return (retention_plan(log, policy, as_of)
            .groupBy("log_database", F.col("_category").alias("category"))
            .agg(F.max("retention_days").alias("retention_days"),
                 F.count(F.when(F.col("purged"), 1)).alias("purged"),
                 F.count(F.when(~F.col("purged"), 1)).alias("kept")))


def store_by_day(log: DataFrame, folder: str) -> DataFrame:
    """Write the log to the new ``folder``, partitioned by ``PARTITION``, and read it back.

    Rows without a database, category or time, and ones whose category is empty, lie in
    partitions of their own. The log's own columns stay in the files.
    """
    placed = log.select("*", F.col("log_database").alias("stored_database"),
                        normalized_category("category").alias("stored_category"),
                        F.to_date("logged_at").alias("stored_day"))
    placed.hint("rebalance", *PARTITION).write.partitionBy(*PARTITION).parquet(folder)
    return log.sparkSession.read.schema(placed.schema).parquet(folder)


def _cutoff(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.col("retention_days"))


def retained_by_day(stored: DataFrame, policy: DataFrame, as_of: str) -> DataFrame:
    """The rows that ``retention_purge`` keeps, without opening files of expired days.

    ``stored`` comes from ``store_by_day``. The policy's cutoffs become a filter on the
    partitions, so only days at or after them are read; rows are then checked one by one. A
    policy of more than ``MOST_RULES`` databases and categories is joined without that filter.
    """
    rules = (policy.groupBy("log_database", "category")
             .agg(F.min("retention_days").alias("retention_days"))
             .select("log_database", "category", F.to_date(_cutoff(as_of)).alias("day"))
             .dropna().limit(MOST_RULES + 1).collect())
    read = stored
    if len(rules) <= MOST_RULES:
        for rule in rules:
            expired = ((F.col("stored_database") == rule["log_database"])
                       & (F.col("stored_category") == rule["category"])
                       & (F.col("stored_day") < F.lit(rule["day"])))
            read = read.where(~F.coalesce(expired, F.lit(False)))
    return retention_purge(read.drop(*PARTITION), policy, as_of)


def stored_days(stored: DataFrame, policy: DataFrame, as_of: str) -> DataFrame:
    """What retention means for each stored database, category and day, with its rows.

    ``action`` is ``remove`` if every row has expired, so that the partition's folder can go,
    ``trim`` on the day of the cutoff, unless that is midnight, and ``keep`` otherwise. Only
    the partitions' names and row counts are read.
    """
    rules = policy.groupBy(F.col("log_database").alias("stored_database"),
                           F.col("category").alias("stored_category")).agg(
        F.min("retention_days").alias("retention_days"))
    cutoff = _cutoff(as_of)
    day = F.col("stored_day").cast("timestamp_ntz")
    return (stored.groupBy(*PARTITION).agg(F.count("*").alias("n_rows"))
            .join(rules, ["stored_database", "stored_category"], "left")
            .select(F.col("stored_database").alias("log_database"),
                    F.col("stored_category").alias("category"),
                    F.col("stored_day").alias("day"), "n_rows",
                    F.when(F.col("stored_day") < F.to_date(cutoff), "remove")
                    .when(day < cutoff, "trim").otherwise("keep").alias("action")))


def distinct_rows(log: DataFrame, within: list[str]) -> DataFrame:
    """One copy per ``log_id``; ``within`` are columns constant over the copies (such as
    the execution) that lead the shuffle key."""
    return log.dropDuplicates([*within, "log_id"])


def execution_summary(log: DataFrame) -> DataFrame:
    """One row per execution: names and status of its last row, times, counts, totals."""
    rows = distinct_rows(log, ["execution_id"])
    last = F.max_by(F.struct("project_name", "package_name", "log_database", "status"),
                    "log_id")
    return (rows.groupBy("execution_id")
            .agg(last.alias("_last"),
                 F.min("logged_at").alias("first_at"),
                 F.max("logged_at").alias("last_at"),
                 F.count("*").alias("n_rows"),
                 F.sum("duration_ms").alias("total_duration_ms"),
                 F.count(F.when(normalized_category("category") == "error", 1))
                 .alias("n_errors"))
            .select("execution_id", "_last.project_name", "_last.package_name",
                    "_last.log_database", "first_at", "last_at", "n_rows",
                    F.col("_last.status").alias("final_status"),
                    "total_duration_ms", "n_errors"))


def failure_rates(summary: DataFrame, failed_status: str = "Failed") -> DataFrame:
    """Executions, failed executions and their ratio per project."""
    return (summary.groupBy("project_name")
            .agg(F.count("*").alias("executions"),
                 F.count(F.when(F.col("final_status") == failed_status, 1)).alias("failed"))
            .withColumn("failure_rate",
                        (F.col("failed") / F.col("executions")).cast("double")))


def overlapping_executions(summary: DataFrame, family_prefix: str) -> DataFrame:
    """Family executions whose [first_at, last_at] overlaps another family execution.

    For execution a, the others overlapping it number
    #{b: b.first <= a.last} - #{b: b.last < a.first} - 1, because every b ending before a
    starts also starts before a ends. Both counts are running totals over one sorted
    sequence of start (or end) events and query points, so no pair of executions is ever
    formed, however many overlap. The family's executions (one row each) are checkpointed
    once, since three plans read them.
    """
    fam = (summary.filter(starts_with_ignoring_case("project_name", family_prefix) &
                          F.col("first_at").isNotNull() & F.col("last_at").isNotNull())
           .select("execution_id", "project_name", "first_at", "last_at"))
    fam = checkpointed(fam)

    def counted(event_time: str, probe_time: str, event_kind: int, probe_kind: int) -> DataFrame:
        events = fam.select(F.col(event_time).alias("_t"), F.lit(event_kind).alias("_k"),
                            F.lit(1).alias("_w"),
                            F.lit(None).cast("long").alias("execution_id"))
        probes = fam.select(F.col(probe_time).alias("_t"), F.lit(probe_kind).alias("_k"),
                            F.lit(0).alias("_w"), "execution_id")
        totals = running_totals(events.unionByName(probes), ["_t", "_k"], weight="_w",
                                name="_n")
        return totals.filter(F.col("_w") == 0).select("execution_id", "_n")

    # starts at or before the probe's end: starts sort before probes at equal times
    started = counted("first_at", "last_at", 0, 1).withColumnRenamed("_n", "_started")
    # ends strictly before the probe's start: probes sort before ends at equal times
    ended = counted("last_at", "first_at", 1, 0).withColumnRenamed("_n", "_ended")
    return (fam.join(started, "execution_id").join(ended, "execution_id")
            .select("execution_id", "project_name",
                    (F.col("_started") - F.col("_ended") - 1).cast("long")
                    .alias("n_overlapping"))
            .filter(F.col("n_overlapping") > 0))


def duration_anomalies(summary: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Executions whose total duration exceeds their project's mean by ``sigmas``
    sample standard deviations; projects need at least two timed executions."""
    timed = summary.filter(F.col("total_duration_ms").isNotNull())
    stats = (timed.groupBy("project_name")
             .agg(F.count("*").alias("_n"),
                  F.mean("total_duration_ms").alias("mean_ms"),
                  F.stddev_samp("total_duration_ms").alias("stddev_ms"))
             .filter(F.col("_n") >= 2).drop("_n"))
    return (timed.join(stats, "project_name")
            .filter(F.col("total_duration_ms") > F.col("mean_ms") + sigmas * F.col("stddev_ms"))
            .select("execution_id", "project_name", "total_duration_ms", "mean_ms",
                    "stddev_ms"))


def quarantine_checks(log: DataFrame, span_end: str) -> DataFrame:
    """Per ``log_id``: copies and failures of each check, counted in one aggregation of
    fixed-width columns that combines copies map-side."""
    end = F.lit(span_end).cast("timestamp_ntz")
    return (log.groupBy("log_id")
            .agg(F.count("*").alias("_copies"),
                 F.count(F.when(F.col("logged_at").isNull(), 1)).alias("null_time"),
                 F.count(F.when(F.col("logged_at") >= end, 1)).alias("after_span"),
                 F.count(F.when(F.col("category").isNull(), 1)).alias("null_category")))


def quarantine_reasons(checks: DataFrame) -> DataFrame:
    """One row per (log_id, failed check) with the number of failing copies."""
    reasons = F.array(
        F.struct(F.lit("null_time").alias("reason"), F.col("null_time").alias("n")),
        F.struct(F.lit("after_span").alias("reason"), F.col("after_span").alias("n")),
        F.struct(F.lit("null_category").alias("reason"), F.col("null_category").alias("n")),
        F.struct(F.lit("repeated").alias("reason"), (F.col("_copies") - 1).alias("n")))
    return (checks.select("log_id", F.inline(F.filter(reasons, lambda r: r["n"] > 0)))
            .withColumn("n", F.col("n").cast("long")))


def clean_rows(log: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One copy of every log_id that fails no check other than being repeated.

    Rows without a finding pass straight through; only repeated ones are grouped.
    """
    found = quarantine.groupBy(F.col("log_id").alias("_id")).agg(
        F.bool_and(F.col("reason") == "repeated").alias("_only_repeated"))
    marked = log.join(found, F.col("log_id").eqNullSafe(F.col("_id")), "left")
    return (marked.where("_only_repeated IS NULL")
            .unionByName(marked.where("_only_repeated").dropDuplicates(["log_id"]))
            .select(log.columns))


def duration_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate median and 95th percentile of durations per project.

    ``percentile_approx`` keeps a mergeable quantile sketch per project, so a project
    holding a large share of the log is combined map-side like any other.
    """
    rows = distinct_rows(log.filter(F.col("duration_ms").isNotNull()), ["project_name"])
    return (rows.groupBy("project_name")
            .agg(F.count("*").alias("n"),
                 F.percentile_approx("duration_ms", [0.5, 0.95], accuracy).alias("_q"))
            .select("project_name", "n", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p95")))


def message_template(message) -> "F.Column":
    """First line of a message with '[ref ...]' parts removed, digit runs as '#'."""
    first_line = F.regexp_extract(message, r"^([^\r\n]*)", 1)
    no_refs = F.regexp_replace(first_line, r"\[ref [^\]]*\]", "")
    return trim_space(F.regexp_replace(no_refs, r"[0-9]+", "#"))


def top_error_templates(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent error message templates, ranked; ties by template."""
    errors = (log.filter(normalized_category("category") == "error")
              .select(message_template(F.col("message")).alias("template"), "log_id")
              .distinct())
    counts = errors.groupBy("template").agg(F.count("*").alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("template").asc()).limit(k)
    from pyspark.sql import Window
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("template").asc()))
        .cast("int").alias("rank"), "template", "n")


def volume_by_day(log: DataFrame) -> DataFrame:
    """Rows, executions and message characters per database, day and status."""
    slim = log.filter(F.col("logged_at").isNotNull()).select(
        "log_id", "log_database", F.to_date("logged_at").alias("day"), "status",
        "execution_id", F.length("message").alias("chars"))
    return (distinct_rows(slim, []).groupBy("log_database", "day", "status")
            .agg(F.count("*").alias("n_rows"),
                 F.countDistinct("execution_id").alias("n_executions"),
                 F.sum("chars").cast("long").alias("message_chars")))
