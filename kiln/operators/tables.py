"""Table maintenance as set operations from one snapshot to the next.

Parquet tables cannot be updated in place, so every mutation returns the
next snapshot as a DataFrame; jobs write it to a new path. Upserts,
insert-if-absent and archival are written so that running them again on
their own output changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.events import utc_instant
from kiln.operators.ordering import ordered_lag, ordered_number
from kiln.operators.relational import pick_per_key, split_by_keys
from kiln.sources.writers import write_csv


def number_rows(rows: DataFrame, order: str, last_id: int = 0, alias: str = "id") -> DataFrame:
    """Rows to append to a table with serial ids: numbered on from ``last_id`` without gaps, in order of a unique column."""
    return ordered_number(rows, order, alias).withColumn(alias, F.col(alias) + last_id)


def audit_since(states: DataFrame | None, changes: DataFrame, key: str, seq: str, fields: Sequence[str],
                update_op: str = "update") -> tuple[DataFrame, DataFrame]:
    """Audit rows of new changes against stored last states, and the states after them.

    ``states`` has the key, ``seq`` and the fields. An update of a known key
    gives a row for each field that differs from the state before it, with its
    ``place`` in order of ``seq`` and field. Only the new changes and the states are read.
    """
    columns = [key, seq, *fields]
    rows = changes if states is None else changes.unionByName(states.select(*columns), allowMissingColumns=True)
    known = ordered_lag(rows, seq, [seq, *fields], partition=[key]).filter(
        (F.col("op") == update_op) & F.col(f"prev_{seq}").isNotNull())
    diffs = _field_changes([F.col(f"prev_{f}") for f in fields], [F.col(f) for f in fields], fields)
    found = known.select(*changes.columns, F.explode(diffs).alias("_d")).select(*changes.columns, "_d.*")
    number = F.array_position(F.array(*map(F.lit, fields)), F.col("field_changed"))
    return (found.withColumn("place", F.col(seq) * len(fields) + number),
            pick_per_key(rows.select(*columns), [key], [seq], last=True))


def upsert(table: DataFrame | None, rows: DataFrame, key: Sequence[str],
           order: Sequence[str | Column], preserve: Mapping[str, Column] | None = None) -> DataFrame:
    """Insert or update by key; the last input row per key wins and its NULLs overwrite.

    ``preserve`` maps columns kept from the stored row when it exists (for
    example ``created_at``) to their value for new keys. The winning rows
    come from an aggregate (no per-key sort). The stored table is split by the
    incoming keys: rows whose key is not loaded pass through an anti-join
    (which streams the stored table without a shuffle when the keys are
    small enough to broadcast), and only the stored rows of loaded keys meet
    the new rows.
    """
    preserve = dict(preserve or {})
    key = list(key)
    latest = pick_per_key(rows, key, order, last=True)
    data_cols = [c for c in latest.columns if c not in key]
    if table is None:
        return latest.withColumns(preserve) if preserve else latest
    out_cols = key + data_cols + list(preserve) + [
        c for c in table.columns if c not in key and c not in data_cols and c not in preserve]
    keys = latest.select(*key)
    kept = table.join(keys, key, "left_anti")
    for c in out_cols:
        if c not in kept.columns:
            source = latest.select(F.col(f"`{c}`") if c in latest.columns else preserve[c])
            kept = kept.withColumn(c, F.lit(None).cast(source.schema[0].dataType))
    carried = [c for c in table.columns if c not in key and c not in data_cols]
    stored = table.join(keys, key, "left_semi").select(
        *key, *[F.col(f"`{c}`").alias(f"_t_{c}") for c in carried], F.lit(True).alias("_in_t"))
    merged = latest.join(stored, key, "left")
    cols = [F.col(f"`{c}`") for c in key + data_cols]
    for c, value in preserve.items():
        stored_value = F.col(f"`_t_{c}`") if c in carried else F.lit(None)
        cols.append(F.when(F.coalesce(F.col("_in_t"), F.lit(False)), stored_value)
                    .otherwise(value).alias(c))
    cols.extend(F.col(f"`_t_{c}`").alias(c) for c in out_cols
                if c not in key and c not in data_cols and c not in preserve)
    return kept.select(*out_cols).unionByName(merged.select(*cols).select(*out_cols))


def insert_if_absent(table: DataFrame | None, rows: DataFrame, key: Sequence[str],
                     order: Sequence[str | Column]) -> DataFrame:
    """Rows to append: the first row per key, only for keys not yet stored.

    Stored rows never change, so loading the same input again appends nothing.
    """
    first = pick_per_key(rows, key, order, last=False)
    if table is None:
        return first
    # Stored keys that are loaded again, found by probing the stored keys with
    # the (usually small) loaded keys; then the loaded rows without them.
    seen = table.select(*key).join(first.select(*key), list(key), "left_semi").distinct()
    return first.join(seen, list(key), "left_anti")


def update_where(table: DataFrame, predicate: Column, values: Mapping[str, Column],
                 flag: str | None = None, first_by: Sequence[str] | None = None) -> DataFrame:
    """Set fields on every row matching ``predicate`` (NULL never matches).

    With ``flag`` a boolean column is added: TRUE on updated rows, NULL
    elsewhere. With ``first_by`` (columns that identify a row, compared in
    order) only the first matching row is updated: its key is found by a
    ``min`` aggregate and the update is a join on it.
    """
    hit = F.coalesce(predicate, F.lit(False))
    if first_by:
        first = table.filter(hit).agg(F.min(F.struct(*first_by)).alias("_k")).select(
            *[F.col("_k")[c].alias(c) for c in first_by]).withColumn("_first", F.lit(True))
        table = table.join(F.broadcast(first), list(first_by), "left")
        hit = F.coalesce(F.col("_first"), F.lit(False))
        table = table.withColumn("_first", hit)
        hit = F.col("_first")
    out = table
    if flag:
        out = out.withColumn("_hit", hit)
        hit = F.col("_hit")
    out = out.withColumns({c: F.when(hit, v).otherwise(F.col(c) if c in table.columns else F.lit(None))
                           for c, v in values.items()})
    if flag:
        out = out.withColumn(flag, F.when(hit, F.lit(True))).drop("_hit")
    return out.drop("_first") if first_by else out


def delete_where(table: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """The rows kept, and a one-row ``deleted`` count. A NULL test keeps the row."""
    hit = F.coalesce(predicate, F.lit(False))
    return table.filter(~hit), table.agg(F.count_if(hit).alias("deleted"))


def _field_changes(prev: Sequence[Column], curr: Sequence[Column], fields: Sequence[str]) -> Column:
    """Array of (field, old, new) structs for fields whose values differ, NULL-safe."""
    items = [F.when(~p.eqNullSafe(c), F.struct(F.lit(f).alias("field_changed"),
                                               p.cast("string").alias("old_value"),
                                               c.cast("string").alias("new_value")))
             for f, p, c in zip(fields, prev, curr)]
    return F.array_compact(F.array(*items))


def audit_changes(old: DataFrame, new: DataFrame, key: Sequence[str],
                  fields: Sequence[str]) -> DataFrame:
    """Field-level differences between two snapshots of a keyed table.

    One row per key present in both and per field whose value differs
    (NULL to a value counts, NULL to NULL does not).
    """
    o = old.select(*key, *[F.col(f).alias(f"_o_{f}") for f in fields])
    n = new.select(*key, *[F.col(f).alias(f"_n_{f}") for f in fields])
    joined = o.join(n, list(key), "inner")
    diffs = _field_changes([F.col(f"_o_{f}") for f in fields],
                           [F.col(f"_n_{f}") for f in fields], fields)
    return joined.select(*key, F.explode(diffs).alias("_d")).select(*key, "_d.*")


def snapshot_at(changes: DataFrame, key: Sequence[str], seq: str, ts: str, at: Column) -> DataFrame:
    """Per key, the row with the largest ``seq`` among rows with ``ts <= at``."""
    return pick_per_key(changes.filter(F.col(ts) <= at), key, [seq], last=True)


def current_state(changes: DataFrame, key: str, seq: str, fields: Sequence[str],
                  ts: str = "changed_at") -> DataFrame:
    """The table after a change stream: each key's row of largest ``seq``, its time as ``updated_at``."""
    latest = pick_per_key(changes.select(key, *fields, ts, seq), [key], [seq], last=True)
    return latest.withColumnRenamed(ts, "updated_at").drop(seq)


def version_starts(changes: DataFrame, key: str, seq: str, fields: Sequence[str]) -> DataFrame:
    """The changes that start a new version of their key, numbered from 1 as ``version``.

    A version is a run of consecutive changes with equal ``fields`` (NULL equals NULL).
    """
    known = ordered_lag(changes, seq, [seq, *fields], partition=[key])
    same = F.col(f"prev_{seq}").isNotNull()
    for f in fields:
        same &= F.col(f).eqNullSafe(F.col(f"prev_{f}"))
    starts = known.filter(~same).select(*changes.columns)
    return ordered_number(starts, seq, "version", partition=[key])


def apply_audited_updates(changes: DataFrame, key: str, seq: str, fields: Sequence[str],
                          op: str = "op", update_op: str = "update",
                          actor: str = "changed_by", ts: str = "changed_at"
                          ) -> tuple[DataFrame, DataFrame]:
    """Apply a change stream in ``seq`` order: the current table and its audit rows.

    Each row is the full state after a change. Every update is compared with
    the key's previous row; each differing field gives an audit row with the
    update's actor and time. The current table holds the latest row per
    key with ``updated_at`` set to its time, which moves even when an
    update changed nothing.
    """
    with_prev = ordered_lag(changes, seq, list(fields), partition=[key])
    updates = with_prev.filter(F.col(op) == update_op)
    diffs = _field_changes([F.col(f"prev_{f}") for f in fields], [F.col(f) for f in fields], fields)
    audit = updates.select(seq, key, F.explode(diffs).alias("_d"), actor, ts).select(
        seq, key, "_d.field_changed", "_d.old_value", "_d.new_value", actor, ts)
    return current_state(changes, key, seq, fields, ts), audit


def audit_day(audit: DataFrame, day: date, ts: str = "changed_at") -> DataFrame:
    """Audit rows from midnight UTC of ``day`` (inclusive) to the next midnight."""
    start, end = utc_instant(day), utc_instant(day + timedelta(days=1))
    return audit.filter((F.col(ts) >= start) & (F.col(ts) < end))


def export_audit_day(audit: DataFrame, day: date, path: str,
                     columns: Sequence[str] = ("user_id", "changed_at", "changed_by",
                                               "field_changed", "old_value", "new_value")) -> str:
    """Write one UTC day of audit rows as headed CSV at ``path`` (a folder of parts)."""
    return write_csv(audit_day(audit, day).select(*columns), path)


def archive_inactive(events: DataFrame, inactive: DataFrame,
                     key: Sequence[str] = ("user_id",)) -> tuple[DataFrame, DataFrame]:
    """All events of the inactive users (to archive) and every other event (live)."""
    return split_by_keys(events, inactive, list(key))


def archive_report(users: DataFrame, as_of: date, user: str = "user_id") -> DataFrame:
    """Exactly one row: the run date, the number of archived users and their ids."""
    ids = users.select(user).distinct().agg(
        F.count(F.lit(1)).alias("archived_users_count"),
        F.array_sort(F.collect_list(user)).alias("archived_user_ids"))
    return ids.select(F.lit(as_of).alias("report_date"), "archived_users_count",
                      F.coalesce("archived_user_ids", F.array().cast("array<bigint>"))
                      .alias("archived_user_ids"))
