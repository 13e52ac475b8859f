"""Type-2 history of the column mapping: validation, change detection, merge.

The history holds one row per mapping version valid over ``[eff_dt, end_dt]``
(both inclusive; ``9999-12-31`` is open). A staged snapshot of one source is
merged into it on a business date ``as_of``:

* ``new`` keys get a version ``[as_of, open]``;
* ``changed`` keys (different change hash) close their current version at
  ``as_of - 1`` and get a new one;
* ``missing`` keys (current but no staged row at all) are closed;
* finally every row with ``eff_dt > end_dt`` is purged, which removes a
  version opened and closed on the same day (the history has day grain).

Keys staged twice with different pending values (``conflict``), keys with
only applied rows (``applied``) and keys with several current versions
(``overlap``) are left alone. All steps are joins and aggregates keyed on
the five mapping key columns; nothing is done row by row.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.dates import OPEN_END, as_date, close_date, inverted_range, valid_at
from vaultweave.functions.keys import exact_values, hash_diff
from vaultweave.operators.mappings import resolve_source_ids, resolved_id_map
from vaultweave.sources.tables import MAPPING_KEYS, MAPPING_TRACKED

log = logging.getLogger("vaultweave")

KEYS = MAPPING_KEYS
TRACKED = MAPPING_TRACKED
HISTORY_COLUMNS = [
    "schema_stg", "table_name_stg", "table_comment_stg", "column_name_stg", "column_comment_stg",
    "datatype_stg", "algorithm", "schema_rdv", "table_name_rdv", "column_name_rdv",
    "column_comment_rdv", "datatype_rdv", "key_type_src", "ref_to_hub", "ref_to_stg",
    "src_stm_id", "eff_dt", "end_dt", "datatype_stg_transform", "upd_user", "table_comment_rdv"]
STAGED_VALUES = [c for c in HISTORY_COLUMNS if c not in ("src_stm_id", "eff_dt", "end_dt")]

SOURCE_OK = "ok"
TOO_MANY_SOURCES = "too many sources"
SOURCE_IS_NULL = "source is null"


# ---------------------------------------------------------------- validation

def check_single_source(staged: DataFrame, column: str = "schema_stg") -> DataFrame:
    """One row: the staged snapshot's single source schema and a status.

    ``n_values`` counts distinct values with null counted as a value (a plain
    ``countDistinct`` would skip it).
    """
    agg = staged.agg(
        (F.count_distinct(column) + F.coalesce(F.max(F.col(column).isNull().cast("int")), F.lit(0)))
        .cast("bigint").alias("n_values"),
        F.max(column).alias("_value"))
    status = (F.when(F.col("n_values") >= 2, F.lit(TOO_MANY_SOURCES))
               .when((F.col("n_values") == 0) | F.col("_value").isNull(), F.lit(SOURCE_IS_NULL))
               .otherwise(F.lit(SOURCE_OK)))
    return agg.select(F.when(status == SOURCE_OK, F.col("_value")).alias(column),
                      status.alias("status"), "n_values")


def require_single_source(staged: DataFrame) -> str:
    """The staged source schema; raises with the status unless it is ``ok``."""
    row = check_single_source(staged).first()
    if row["status"] != SOURCE_OK:
        raise ValueError(f"staged mapping rejected: {row['status']}")
    return row["schema_stg"]


def parse_scope(scope: str | None) -> tuple[str, str] | None:
    """``'schema.table'`` -> (schema, table), split at the first dot."""
    if scope is None:
        return None
    if "." not in scope:
        raise ValueError(f"scope {scope!r} is not 'schema.table'")
    schema, table = scope.split(".", 1)
    return schema, table


def in_scope(scope: str | None) -> Column:
    parts = parse_scope(scope)
    if parts is None:
        return F.lit(True)
    return F.coalesce((F.col("schema_stg") == parts[0]) & (F.col("table_name_stg") == parts[1]), F.lit(False))


def pending_in_scope(staged: DataFrame, scope: str | None = None) -> DataFrame:
    """Staged rows still pending (``apply_f = 0``), optionally of one table."""
    return staged.where((F.col("apply_f") == 0) & in_scope(scope))


def any_null(columns) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def staged_key_violations(staged: DataFrame, keys=KEYS) -> DataFrame:
    """Staged rows the merge cannot apply.

    ``null_key_part``: rows with a null key column, grouped null-safely.
    ``conflicting_duplicate``: complete keys with two or more distinct pending
    rows; ``n_rows`` counts all their pending rows. Identical repeats are
    collapsed by a map-side aggregate before the per-key count.
    """
    nulls = (staged.where(any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
                   .withColumn("problem", F.lit("null_key_part")))
    pending = staged.where(~any_null(keys) & (F.col("apply_f") == 0))
    per_row = pending.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n"))
    dup = (per_row.groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct"), F.sum("_n").alias("n_rows"))
                  .where(F.col("_distinct") >= 2).drop("_distinct")
                  .withColumn("problem", F.lit("conflicting_duplicate")))
    cols = [*keys, "problem", F.col("n_rows").cast("bigint").alias("n_rows")]
    return nulls.select(*cols).unionByName(dup.select(*cols))


def quarantined_rows(staged: DataFrame, keys=KEYS) -> DataFrame:
    """Staged rows a merge sets aside, each with its reason.

    ``null_key_part`` for rows with a null key column; ``conflicting_duplicate``
    for the pending rows of complete keys that have two or more distinct
    pending rows. Repeats are kept.
    """
    nulls = staged.where(any_null(keys)).withColumn("reason", F.lit("null_key_part"))
    pending = staged.where(~any_null(keys) & (F.col("apply_f") == 0))
    conflicted = (pending.select(*staged.columns).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") >= 2).select(*keys))
    dup = pending.join(conflicted, on=list(keys), how="left_semi").withColumn("reason", F.lit("conflicting_duplicate"))
    return nulls.unionByName(dup.select(*staged.columns, "reason"))


def backdated_conflicts(history: DataFrame, staged: DataFrame, as_of, keys=KEYS) -> DataFrame:
    """Pending keys whose history already has versions that start after ``as_of``.

    A merge of that date would put its version beneath a later one.
    """
    pending = staged.where(~any_null(keys) & (F.col("apply_f") == 0)).select(*keys).distinct()
    later = history.where(~any_null(keys)).groupBy(*keys).agg(
        F.max("eff_dt").alias("latest_eff_dt"), F.count_if(F.col("eff_dt") > F.lit(as_date(as_of))).alias("n_later"))
    return later.where(F.col("n_later") > 0).join(pending, on=list(keys), how="left_semi")


# ---------------------------------------------------------- history checks

def current_version_counts(history: DataFrame, as_of, keys=KEYS) -> DataFrame:
    """Current rows per key (null equal to null); above 1 means overlap."""
    return (history.where(valid_at(as_of)).groupBy(*keys)
                   .agg(F.count(F.lit(1)).cast("bigint").alias("n_current")))


def purge_inverted(history: DataFrame) -> DataFrame:
    """Drop rows whose range is inverted; rows with a null date stay."""
    return history.where(~inverted_range())


def integrity_report(history: DataFrame, as_of, keys=KEYS) -> DataFrame:
    """Counts of inverted ranges, missing dates, overlapping keys, null key parts."""
    rows = history.agg(
        F.count_if(inverted_range()).alias("inverted_range"),
        F.count_if(F.col("eff_dt").isNull() | F.col("end_dt").isNull()).alias("null_dates"),
        F.count_if(any_null(keys)).alias("null_key_part"))
    row_checks = rows.select(F.expr(
        "stack(3, 'inverted_range', inverted_range, 'null_dates', null_dates, "
        "'null_key_part', null_key_part) AS (check, n)"))
    overlap = (current_version_counts(history, as_of, keys).where(F.col("n_current") >= 2)
               .agg(F.count(F.lit(1)).alias("n")).select(F.lit("overlapping_current").alias("check"), "n"))
    return row_checks.unionByName(overlap).select("check", F.col("n").cast("bigint"))


def changes_between(history: DataFrame, start, end, keys=KEYS, tracked=TRACKED) -> DataFrame:
    """Keys added, removed, changed or ambiguous between two business dates."""
    v1, v2 = valid_at(start), valid_at(end)
    per_key = (history.where(v1 | v2).withColumn("_h", hash_diff(tracked))
               .groupBy(*keys).agg(F.count_if(v1).alias("a"), F.count_if(v2).alias("b"),
                                   F.max(F.when(v1, F.col("_h"))).alias("h1"),
                                   F.max(F.when(v2, F.col("_h"))).alias("h2")))
    change = (F.when((F.col("a") > 1) | (F.col("b") > 1), F.lit("ambiguous"))
               .when((F.col("a") == 0) & (F.col("b") == 1), F.lit("added"))
               .when((F.col("a") == 1) & (F.col("b") == 0), F.lit("removed"))
               .when((F.col("a") == 1) & (F.col("b") == 1) & (F.col("h1") != F.col("h2")), F.lit("changed")))
    return per_key.select(*keys, change.alias("change")).where(F.col("change").isNotNull())


# ------------------------------------------------------------ classification

def classify_changes(history: DataFrame, staged: DataFrame, as_of, source: str,
                     scope: str | None = None, keys=KEYS, tracked=TRACKED, exact: bool = False) -> DataFrame:
    """Label each key of the staged source against the history current on ``as_of``.

    A key has changed when the hash of its ``tracked`` columns has, or with
    ``exact`` when one of these columns has.

    Returns the keys, ``change`` and, for use by the merge, ``_staged`` (the
    single pending staged row with its hash), ``_cur_hash``, ``_cur_src`` and
    ``_n_cur``. One keyed full outer join of per-key aggregates replaces a
    per-row lookup; staged rows with a null key part take no part.
    """
    state = exact_values if exact else hash_diff
    current = history.where(valid_at(as_of) & (F.col("schema_stg") == F.lit(source)) & in_scope(scope))
    hist = (current.withColumn("_h", state(tracked)).groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("_n_cur"), F.max("_h").alias("_cur_hash"),
                        F.max("src_stm_id").alias("_cur_src")))
    values = [c for c in staged.columns if c != "apply_f"]
    pending = F.col("apply_f") == 0
    stg = (staged.where(~any_null(keys) & in_scope(scope)).distinct()
                 .groupBy(*keys)
                 .agg(F.count_if(pending).alias("_n_pend"),
                      F.max(F.when(pending, F.struct(state(tracked).alias("hash"),
                                                     *[F.col(c) for c in values]))).alias("_staged"),
                      F.lit(True).alias("_in_stage")))
    both = stg.join(hist, on=list(keys), how="full_outer")
    n_cur = F.coalesce(F.col("_n_cur"), F.lit(0))
    change = (F.when(F.col("_in_stage").isNull(), F.lit("missing"))
               .when(F.col("_n_pend") >= 2, F.lit("conflict"))
               .when(F.col("_n_pend") == 0, F.lit("applied"))
               .when(n_cur >= 2, F.lit("overlap"))
               .when(n_cur == 0, F.lit("new"))
               .when(F.col("_staged.hash") != F.col("_cur_hash"), F.lit("changed"))
               .otherwise(F.lit("unchanged")))
    return both.select(*keys, change.alias("change"), "_staged", "_cur_hash", "_cur_src",
                       n_cur.alias("_n_cur"))


def public_classes(classified: DataFrame, keys=KEYS) -> DataFrame:
    return classified.select(*keys, "change")


def column_changes(classified: DataFrame, history: DataFrame, as_of, keys=KEYS, tracked=TRACKED) -> DataFrame:
    """Each tracked column in which a key's staged row differs from its current version.

    ``classified`` comes from :func:`classify_changes` by hash. Values are
    compared one by one, null equal to null only, so ``seen_by_hash`` is false
    for differences that the hash hides and a merge leaves out.
    """
    both = classified.where(F.col("change").isin("changed", "unchanged")).join(history.where(valid_at(as_of)), list(keys))
    each = F.array(*[F.struct(F.lit(c).alias("changed_column"), F.col(c).alias("old_value"), F.col(f"_staged.{c}").alias("new_value"))
                     for c in tracked])
    differing = F.filter(each, lambda x: ~x.old_value.eqNullSafe(x.new_value))
    return both.select(*keys, F.inline(differing), (F.col("change") == "changed").alias("seen_by_hash")).select(
        *keys, "changed_column", "old_value", "new_value", "seen_by_hash")


# --------------------------------------------------------------------- merge

@dataclass
class MergeResult:
    source: str
    classified: DataFrame
    next_history: DataFrame
    delta: DataFrame
    staged: DataFrame
    report: DataFrame


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def source_tables(registry: DataFrame, source: str) -> DataFrame:
    """``(table_name_stg, _new_src, _n_src)`` of the registry tables under ``source``'s system.

    ``_n_src`` counts the matches, so a name that is missing (no row) or
    ambiguous (several) can fail the job where it is used.
    """
    from vaultweave.operators.mappings import registry_tables

    system = source[4:] if source.startswith("stg_") else source
    return (registry_tables(registry).where(F.col("system") == F.lit(system))
            .groupBy(F.col("table").alias("table_name_stg"))
            .agg(F.max("src_stm_id").alias("_new_src"), F.count(F.lit(1)).alias("_n_src")))


def new_version_sources(classified: DataFrame, registry: DataFrame, source: str) -> dict[str, int]:
    """Registry ids of the tables of new keys; fails on unknown or ambiguous names.

    The lookup uses the table under the source's system in the registry. The
    list holds one entry per staged table, so it is small by construction.
    """
    tables = [r["table_name_stg"] for r in
              classified.where(F.col("change") == "new").select("table_name_stg").distinct().collect()]
    if not tables:
        return {}
    names = [f"{source}.{t}" for t in tables]
    spark = classified.sparkSession
    resolved = resolve_source_ids(spark.createDataFrame([(n,) for n in names], "name string"), registry)
    ids = resolved_id_map(resolved, names)
    return {t: ids[f"{source}.{t}"] for t in tables}


def merge_history(history: DataFrame, staged: DataFrame, registry: DataFrame, as_of,
                  scope: str | None = None, keys=KEYS, tracked=TRACKED,
                  materialize: bool = False, exact: bool = False) -> MergeResult:
    """Merge a staged snapshot into the history on ``as_of``.

    Validates the single source, classifies keys, resolves the ids of new
    versions inside the plan (a table with no or several registry matches
    fails the job, so nothing is written), then composes the next history, the change set, the marked
    snapshot and the report. Only current rows of the scope are shuffled;
    other rows pass straight through. With ``materialize`` the classified keys
    are checkpointed once, for jobs that write several of the outputs. ``exact``
    is that of ``classify_changes``.
    """
    source = require_single_source(staged)
    parse_scope(scope)
    day = as_date(as_of)
    classified = classify_changes(history, staged, day, source, scope, keys, tracked, exact)
    if materialize:
        from vaultweave.session import cut_lineage
        classified = cut_lineage(classified)

    touched_rows = valid_at(day) & F.coalesce(F.col("schema_stg") == F.lit(source), F.lit(False)) & in_scope(scope)
    touch = history.where(touched_rows)
    rest = history.where(~touched_rows)

    # One keyed join of the classes to the current rows they cover: each
    # joined row yields its old version (kept, or closed at as_of - 1) and,
    # for new and changed keys, the new version. Keys are unique in
    # ``classified`` and a changed key has exactly one current version, so
    # every version is produced once.
    fresh_src = source_tables(registry, source)
    c = classified.join(fresh_src, on="table_name_stg", how="left").alias("c")
    t = touch.alias("t")
    joined = c.join(t, _null_safe_on(c, t, keys), "left")
    has_old = F.col("t.eff_dt").isNotNull()
    closes = F.col("c.change").isin("changed", "missing")
    unresolved = F.raise_error(F.concat(F.lit(f"cannot resolve the source id of {source}."),
                                        F.coalesce(F.col("c.table_name_stg"), F.lit("NULL")),
                                        F.lit(": "), F.coalesce(F.col("c._n_src"), F.lit(0)).cast("string"),
                                        F.lit(" registry matches")))
    new_src = F.when(F.col("c.change") == "new",
                     F.when(F.col("c._n_src") == 1, F.col("c._new_src")).otherwise(unresolved.cast("bigint"))) \
        .otherwise(F.col("c._cur_src"))

    old_cols, new_cols = [], []
    for n in history.columns:
        old_cols.append((F.when(closes, F.lit(close_date(day))).otherwise(F.col("t.end_dt")) if n == "end_dt"
                         else F.col(f"t.{n}")).alias(n))
        if n == "src_stm_id":
            new_cols.append(new_src.cast("bigint").alias(n))
        elif n == "eff_dt":
            new_cols.append(F.lit(day).alias(n))
        elif n == "end_dt":
            new_cols.append(F.lit(OPEN_END).alias(n))
        else:
            new_cols.append(F.col(f"c._staged.{n}").alias(n))
    old_version = F.when(has_old, F.struct(F.when(closes, F.lit("close")).otherwise(F.lit("keep")).alias("_action"),
                                           F.col("c.change").alias("_why"), *old_cols))
    new_version = F.when(F.col("c.change").isin("new", "changed"),
                         F.struct(F.lit("insert").alias("_action"), F.col("c.change").alias("_why"), *new_cols))
    versions = (joined.select(F.explode(F.array_compact(F.array(old_version, new_version))).alias("v"))
                      .select("v.*"))

    before_purge = rest.select(F.lit("keep").alias("_action"), F.lit(None).cast("string").alias("_why"),
                               *history.columns).unionByName(versions)
    next_history = purge_inverted(before_purge).select(*history.columns)
    # Change set in one pass over the produced versions: each version keeps
    # its action and, when its range is inverted, is listed again as purged.
    as_action = lambda a: F.struct(a.alias("action"), *[F.col(n) for n in history.columns])
    tagged = versions.select(F.explode(F.array_compact(F.array(
        F.when(F.col("_action") != "keep", as_action(F.col("_action"))),
        F.when(inverted_range(), as_action(F.lit("purge")))))).alias("d")).select("d.*")
    delta = tagged.unionByName(rest.where(inverted_range()).select(F.lit("purge").alias("action"), *history.columns))

    marked = mark_applied(staged, classified, keys)

    # A new key gets one inserted version, a changed key one insert (its
    # close is an update, not a delete), and a missing key counts its closed
    # rows; all three come from the same pass over the produced versions.
    report = versions.agg(
        F.count_if((F.col("_action") == "insert") & (F.col("_why") == "new")).cast("bigint").alias("inserted"),
        F.count_if((F.col("_action") == "insert") & (F.col("_why") == "changed")).cast("bigint").alias("updated"),
        F.count_if((F.col("_action") == "close") & (F.col("_why") == "missing")).cast("bigint").alias("deleted"),
    ).select(F.lit(source).alias("schema_stg"), "inserted", "updated", "deleted")
    return MergeResult(source, classified, next_history, delta, marked, report)


def mark_applied(staged: DataFrame, classified: DataFrame, keys=KEYS) -> DataFrame:
    """Set ``apply_f = 1`` on pending rows of keys classed new or changed.

    Other rows keep their flag; rows with a null key part never match.
    """
    flagged = (classified.where(F.col("change").isin("new", "changed")).select(*keys)
               .withColumn("_apply", F.lit(True)))
    marked = staged.join(flagged, on=list(keys), how="left")
    return marked.select(*[F.when((F.col("apply_f") == 0) & F.col("_apply").isNotNull(), F.lit(1))
                             .otherwise(F.col("apply_f")).cast("int").alias("apply_f") if n == "apply_f"
                           else F.col(n) for n in staged.columns])


def close_missing(history: DataFrame, staged: DataFrame, as_of, scope: str | None = None,
                  keys=KEYS, source: str | None = None) -> DataFrame:
    """Current in-scope rows whose key has no staged row at all, closed at ``as_of - 1``.

    Only rows of ``source`` can be missing: by default the scope's schema, or
    else the one source of the snapshot. An empty snapshot is an error, as it
    would close everything.

    A staged row counts whether pending or applied; a null key part matches
    nothing.
    """
    day = as_date(as_of)
    if staged.isEmpty():
        raise ValueError("the staged snapshot is empty")
    source = source or (parse_scope(scope)[0] if scope else require_single_source(staged))
    current = history.where(valid_at(day) & in_scope(scope) & (F.col("schema_stg") == source))
    present = staged.where(~any_null(keys)).select(*keys).distinct()
    gone = current.join(present, on=list(keys), how="left_anti")
    return gone.select(*[F.lit(close_date(day)).alias(n) if n == "end_dt" else F.col(n) for n in history.columns])
