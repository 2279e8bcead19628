"""Dated history dimensions (slowly changing dimension, type 2 with type 1 overwrites).

A version is open while it expires on 9999-12-31; versions of a key cover half-open date
intervals [row_effective_date, row_expiration_date). "Open" always means the sentinel
date: the current-row flag is informational and may disagree. Keys compare exactly and a
key with a NULL part never matches anything, so such rows are never closed or updated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import all_not_null, differs, is_open, open_end, run_date
from cairn.operators.ordering import running_totals
from cairn.operators.sync import NAME_COLLATION

EFFECTIVE, EXPIRES = "row_effective_date", "row_expiration_date"
INSERTED, UPDATED, CURRENT = "row_insert_date", "row_update_date", "row_is_current"


def _any(conds):
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def next_keys(rows: DataFrame, existing: DataFrame, sk: str, order: list[str],
              name: str | None = None) -> DataFrame:
    """Number ``rows`` densely after the largest ``sk`` of ``existing``, in ``order``
    (any order when ``order`` is empty).

    The largest key is a one-row aggregate joined to the numbered rows, so it is computed
    inside the same job rather than fetched to the driver first.
    """
    start = existing.agg(F.coalesce(F.max(sk), F.lit(0)).cast("long").alias("_start"))
    return (running_totals(rows, order, name="_rank").crossJoin(F.broadcast(start))
            .withColumn(name or sk, (F.col("_start") + F.col("_rank")).cast("long"))
            .drop("_rank", "_start"))


def scd_merge(history: DataFrame, source: DataFrame, keys: list[str], tracked: list[str],
              overwritten: list[str], as_of, sk: str, with_actions: bool = False,
              key_floor: DataFrame | None = None, current: DataFrame | None = None,
              ignoring_case: list[str] = ()) -> DataFrame:
    """Merge a staged extract into a history dimension; returns the whole new history.

    For each source row whose key has open versions: when a tracked column differs
    (NULL-safely) from any open version, every open version closes on ``as_of`` and one new
    version opens; otherwise open versions whose overwritten columns differ take the
    source's values in place. A source key without an open version opens one. Closed
    versions and keys absent from the source are returned unchanged; given ``current``, the
    current-state table after the same refresh, open versions whose key is in neither are
    closed as by ``expire_missing``. ``with_actions`` adds ``_action`` ('opened', 'closed',
    'overwritten', 'expired' or NULL) for counting what changed.

    New versions get unique surrogate keys above every key of ``key_floor`` (the history
    unless given), with gaps, like a database's identity column. The keys are drawn while
    the result is computed, so write the result before using it twice.

    Key columns named in ``ignoring_case`` also match when they differ in case or trailing
    spaces; versions keep the spelling of the history. Where open versions of one key are
    spelled in several ways, it is unclear which one a source row means: they stay as they are
    and the source row is left out.

    Open versions, source rows and current keys are shuffled together by their key, once, and
    compared inside their group; closed versions only pass by.
    """
    day = run_date(as_of)
    attrs = tracked + overwritten
    may_match = F.coalesce(is_open(EXPIRES) & all_not_null(keys), F.lit(False))

    def side(rows, columns, name):
        return rows.select(*[F.collate(F.col(c), NAME_COLLATION).alias(c) if c in ignoring_case
                             else F.col(c) for c in columns], F.lit(name).alias("_side"))

    rows = side(history.filter(may_match), history.columns, 0).unionByName(
        side(source, keys + attrs, 1), allowMissingColumns=True)
    if current is not None:
        rows = rows.unionByName(side(current, keys, 2),
                                allowMissingColumns=True)
    stored, staged = F.col("_side") == 0, F.col("_side") == 1
    by_key = Window.partitionBy(*keys).orderBy("_side", F.col(sk).asc_nulls_last())
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spelling = {k: F.collate(F.col(k), "UTF8_BINARY") if k in ignoring_case else F.col(k)
                for k in keys}
    unclear = F.lit(False)
    if ignoring_case:
        spelled = F.when(stored, F.struct(*[spelling[k] for k in ignoring_case]))
        unclear = F.coalesce(F.min(spelled).over(whole) != F.max(spelled).over(whole),
                             F.lit(False))
    joined = rows.withColumns({
        "_new": F.first(F.when(staged, F.struct(*attrs)), ignorenulls=True).over(whole),
        "_staged": F.count(F.when(staged, 1)).over(whole),
        "_known": F.min("_side").over(whole) == 0,
        "_present": F.max("_side").over(whole) > 0,
        "_unclear": unclear,
        "_first": F.row_number().over(by_key) == 1})
    message = F.concat(F.lit("two source rows share the key "),
                       F.to_json(F.struct(*[v.alias(k) for k, v in spelling.items()])))
    joined = joined.filter(F.when((F.col("_staged") > 1) & all_not_null(keys),
                                  F.raise_error(message)).otherwise(F.lit(True)))
    found = (F.col("_staged") > 0) & ~F.col("_unclear")
    gone = F.lit(False) if current is None else ~F.col("_present")

    def changed(columns):
        return found & _any([differs(F.col(f"_new.{c}"), F.col(c), True) for c in columns])

    joined = joined.withColumn("_close", F.max(stored & changed(tracked)).over(whole)).filter(
        stored | (staged & ~F.col("_known")))
    close = F.col("_close")
    overwrite = ~close & changed(overwritten)
    updated = {EXPIRES: F.when(close | gone, day), CURRENT: F.when(close, F.lit("N")),
               UPDATED: F.when(close | overwrite | gone, day),
               **{c: F.when(overwrite, F.col(f"_new.{c}")) for c in overwritten}}
    fresh = {EFFECTIVE: day, INSERTED: day, UPDATED: day, EXPIRES: open_end(),
             CURRENT: F.lit("Y")}

    def version(values, action):
        return F.struct(*[(spelling[c] if c in keys else values(c)).cast(
            history.schema[c].dataType).alias(c) for c in history.columns],
            action.cast("string").alias("_action"))

    kept = version(lambda c: updated[c].otherwise(F.col(c)) if c in updated else F.col(c),
                   F.when(close, "closed").when(overwrite, "overwritten").when(gone, "expired"))
    opened = version(lambda c: fresh[c] if c in fresh else F.col(f"_new.{c}") if c in attrs
                     else F.lit(None), F.lit("opened"))
    added = version(lambda c: fresh[c] if c in fresh else F.col(c) if c in attrs
                    else F.lit(None), F.lit("opened"))
    merged = joined.select(F.inline(
        F.when(staged, F.array(added)).when(close & F.col("_first"), F.array(kept, opened))
        .otherwise(F.array(kept))))
    passive = history.filter(~may_match).withColumn("_action", F.lit(None).cast("string"))
    floor = (history if key_floor is None else key_floor).agg(
        F.coalesce(F.max(sk), F.lit(0)).cast("long")).scalar()
    out = (passive.unionByName(merged)
           .withColumn("_id", F.monotonically_increasing_id() + 1)
           .withColumn(sk, F.when(F.col("_action") == "opened", floor + F.col("_id"))
                       .otherwise(F.col(sk)).cast(history.schema[sk].dataType)).drop("_id"))
    return out if with_actions else out.drop("_action")


def expire_missing(history: DataFrame, current: DataFrame, keys: list[str], as_of,
                   flag_col: str | None = None, with_actions: bool = False) -> DataFrame:
    """Close open versions whose key left the current-state table.

    The two dates are set to ``as_of``; the flag column changes only when ``flag_col`` is
    given. Only open versions are joined to the distinct current keys; closed ones pass
    by. A history row with a NULL key part is never expired. ``with_actions`` adds ``_action`` ('expired' or NULL).
    """
    day = run_date(as_of)
    present = current.select(*keys).distinct().withColumn("_present", F.lit(True))
    may_close = F.coalesce(is_open(EXPIRES) & all_not_null(keys), F.lit(False))
    j = (history.filter(may_close).join(present, keys, "left")
         .unionByName(history.filter(~may_close).withColumn("_present", F.lit(True))))
    gone = F.col("_present").isNull()
    out = []
    for c in history.columns:
        if c in (EXPIRES, UPDATED):
            v = F.when(gone, day).otherwise(F.col(c))
        elif flag_col and c == flag_col:
            v = F.when(gone, F.lit("N")).otherwise(F.col(c))
        else:
            v = F.col(c)
        out.append(v.cast(history.schema[c].dataType).alias(c))
    if with_actions:
        out.append(F.when(gone, "expired").alias("_action"))
    return j.select(*out)


def surrogate_keys(source: DataFrame, history: DataFrame, keys: list[str],
                   sk: str) -> DataFrame:
    """Dense new surrogate keys for source keys without history, in key order."""
    new = (source.select(*keys).distinct()
           .join(history.select(*keys).distinct(), keys, "left_anti"))
    return next_keys(new, history, sk, keys)


def as_of(history: DataFrame, day) -> DataFrame:
    """Versions valid on ``day``: effective on or before it, expiring after it."""
    d = run_date(day)
    return history.filter((F.col(EFFECTIVE) <= d) & (d < F.col(EXPIRES)))


def integrity_problems(history: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with several open versions, overlapping versions or contradicting flags.

    Overlap is found per key in one pass over the versions sorted by start: a version
    overlaps an earlier one when some earlier end lies after its start, and a later one
    when some later start lies before its end. Empty intervals overlap nothing.
    """
    h = history.filter(all_not_null(keys))
    a, b = F.col(EFFECTIVE), F.col(EXPIRES)
    nonempty = h.filter(a < b)
    w = Window.partitionBy(*keys).orderBy(EFFECTIVE, EXPIRES, h.columns[0])
    prev_end = F.max(b).over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead(a).over(w)  # the least later start, as rows are sorted by start
    overlapping = (nonempty.withColumn("_prev_end", prev_end)
                   .withColumn("_next_start", next_start)
                   .filter(F.coalesce(F.col("_prev_end") > a, F.lit(False)) |
                           F.coalesce(F.col("_next_start") < b, F.lit(False)))
                   .groupBy(*keys).agg(F.count("*").alias("n_rows"))
                   .withColumn("problem", F.lit("overlap")))
    opened = is_open(EXPIRES)
    per_key = h.groupBy(*keys).agg(
        F.count(F.when(opened, 1)).alias("_open"),
        F.count(F.when(((F.col(CURRENT) == "Y") & ~opened) |
                       ((F.col(CURRENT) == "N") & opened), 1)).alias("_mismatch"))
    multiple = (per_key.filter(F.col("_open") >= 2)
                .select(*keys, F.lit("multiple_open").alias("problem"),
                        F.col("_open").alias("n_rows")))
    mismatch = (per_key.filter(F.col("_mismatch") > 0)
                .select(*keys, F.lit("flag_mismatch").alias("problem"),
                        F.col("_mismatch").alias("n_rows")))
    return (multiple.unionByName(overlapping.select(*keys, "problem", "n_rows"))
            .unionByName(mismatch)
            .withColumn("n_rows", F.col("n_rows").cast("long")))


def repaired(history: DataFrame, keys: list[str], sk: str, as_of) -> DataFrame:
    """History without overlaps or second open versions, and flags that agree with the dates.

    In the order of their dates, a key's versions end at the latest where the next one begins.
    Only rows in which the end or the flag changes get a new update date. NULLs in a key equal
    each other. No row is added or removed, and repairing again changes nothing.
    """
    order = Window.partitionBy(*keys).orderBy(EFFECTIVE, EXPIRES, sk)
    ends = F.least(EXPIRES, F.lead(EFFECTIVE).over(order))
    flag = F.when(is_open("_ends"), "Y").otherwise("N")
    changed = ~F.col("_ends").eqNullSafe(F.col(EXPIRES)) | ~flag.eqNullSafe(F.col(CURRENT))
    new = {EXPIRES: F.col("_ends"), CURRENT: flag,
           UPDATED: F.when(changed, run_date(as_of)).otherwise(F.col(UPDATED))}
    return history.withColumn("_ends", ends).select(
        [new.get(c, F.col(c)).alias(c) for c in history.columns])


def reconcile(state: DataFrame, history: DataFrame, keys: list[str],
              compare: list[str]) -> DataFrame:
    """Keys in the current state without an open version, the reverse, or differing."""
    open_rows = history.filter(is_open(EXPIRES)).select(
        *[F.col(k).alias(f"_h_{k}") for k in keys],
        *[F.col(c).alias(f"_h_{c}") for c in compare], F.lit(True).alias("_h"))
    st = state.select(*keys, *compare, F.lit(True).alias("_st"))
    cond = reduce(lambda x, y: x & y, [F.col(k) == F.col(f"_h_{k}") for k in keys])
    j = st.join(open_rows, cond, "full_outer")
    diff = _any([differs(F.col(c), F.col(f"_h_{c}"), True) for c in compare])
    finding = (F.when(F.col("_h").isNull(), "state_only")
               .when(F.col("_st").isNull(), "history_only")
               .when(diff, "differs"))
    key_out = [F.when(F.col("_st").isNotNull(), F.col(k)).otherwise(F.col(f"_h_{k}")).alias(k)
               for k in keys]
    return (j.select(*key_out, finding.alias("finding"))
            .filter(F.col("finding").isNotNull()).distinct())


def churn_by_month(history: DataFrame, group: list[str]) -> DataFrame:
    """Versions opened and closed per group and calendar month.

    A version counts as opened in the month of its effective date and as closed in the
    month of its expiration date unless it is still open. One aggregation with map-side
    combining; a group holding most of the history is combined like any other.
    """
    opened = history.select(*group, F.trunc(EFFECTIVE, "month").alias("month"),
                            F.lit(1).alias("_o"), F.lit(0).alias("_c"))
    closed = (history.filter(~is_open(EXPIRES))
              .select(*group, F.trunc(EXPIRES, "month").alias("month"),
                      F.lit(0).alias("_o"), F.lit(1).alias("_c")))
    return (opened.unionByName(closed).groupBy(*group, "month")
            .agg(F.sum("_o").cast("long").alias("versions_opened"),
                 F.sum("_c").cast("long").alias("versions_closed")))
