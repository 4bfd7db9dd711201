"""The users table: daily CSV loads, the audited change stream and snapshot diffs."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.dates import utc_date
from kiln.functions.parsing import UNICODE_WHITESPACE, nullify_blank, reads_as_integer, try_cast
from kiln.operators.events import utc_instant
from kiln.operators.tables import (apply_audited_updates, audit_changes, audit_day, audit_since, current_state,
                                   number_rows, snapshot_at, upsert, version_starts)
from kiln.plans.common import latest_date
from kiln.session import run_dir
from kiln.sources import read_csv, read_table, write_csv, write_csv_by, write_snapshot
from kiln.sources.store import LastingTables

USER_FIELDS = ["name", "email", "role"]
AUDIT_COLUMNS = ["change_id", "user_id", "field_changed", "old_value", "new_value",
                 "changed_by", "changed_at"]
EXPORT_COLUMNS = ["user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value"]
EXPORT_SCHEMA = ("user_id BIGINT, changed_at TIMESTAMP, changed_by STRING, field_changed STRING, "
                 "old_value STRING, new_value STRING")
STORED = ["_file", "_row"]


def parse_user_drops(drops: DataFrame) -> DataFrame:
    """Stripped, typed user rows with a ``reject_reason`` (NULL when accepted).

    Every field loses surrounding Unicode white space and empty becomes NULL.
    Rows without id or name, or with an id or age that is not an integer,
    are rejected; id 0 is a valid id.
    """
    cols = ["id", "name", "age", "city"]
    df = drops.withColumns({c: nullify_blank(c, strip=True) for c in cols})
    id_int = try_cast("id", "int")
    age_int = try_cast("age", "int")
    reason = (F.when(F.col("id").isNull(), "id_null")
              .when(~reads_as_integer("id") | id_int.isNull(), "id_not_integer")
              .when(F.col("name").isNull(), "name_null")
              .when(F.col("age").isNotNull() & (~reads_as_integer("age") | age_int.isNull()),
                    "age_not_integer"))
    return df.select(id_int.alias("id"), "name", age_int.alias("age"), "city", "load_date",
                     *[c for c in STORED if c in df.columns], reason.alias("reject_reason"),
                     F.col("id").alias("raw_id"), F.col("age").alias("raw_age"))


def load_users(drops: DataFrame, stored: DataFrame | None, load_time) -> tuple[DataFrame, DataFrame]:
    """Next users table and the rejected rows; the latest accepted row per id wins."""
    parsed = parse_user_drops(drops)
    accepted = parsed.filter(F.col("reject_reason").isNull())
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        F.col("raw_id").alias("id"), "name", F.col("raw_age").alias("age"), "city", "load_date",
        "reject_reason")
    order = ["load_date", *[c for c in STORED if c in accepted.columns]]
    table = upsert(stored, accepted.select("id", "name", "age", "city", *order), ["id"], order,
                   preserve={"created_at": load_time})
    return table.select("id", "name", "age", "city", "created_at"), rejected


def user_csv_load(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Load all user drops; writes rejects and the upserted users table."""
    drops = read_table(spark, base_dir, "user_csv", storage_order=True)
    table, rejected = load_users(drops, None, utc_instant(as_of or datetime.now(timezone.utc)))
    out = run_dir(spark, "user_csv_load")
    write_snapshot(rejected, f"{out}/rejected")
    return spark.read.parquet(write_snapshot(table, f"{out}/users"))


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_changes")


def audited(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current users table and the audit rows of the whole change stream."""
    return apply_audited_updates(_changes(spark, base_dir), "user_id", "change_id", USER_FIELDS)


def user_audit_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the change stream in order; writes the current table and the audit rows."""
    current, audit = audited(spark, base_dir)
    out = run_dir(spark, "user_audit_apply")
    write_snapshot(current, f"{out}/users")
    path = write_snapshot(audit.select(*AUDIT_COLUMNS), f"{out}/users_audit", mode="append")
    return spark.read.parquet(path)


def user_current_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users table after the whole change stream, written and read back."""
    current = current_state(_changes(spark, base_dir), "user_id", "change_id", USER_FIELDS)
    return spark.read.parquet(write_snapshot(current, f"{run_dir(spark, 'user_current_table')}/users"))


def user_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every user with the time it held; the latest has no end.

    A version ends where the next one starts, found by its number, so a user
    with very many versions is joined in many tasks.
    """
    starts = version_starts(_changes(spark, base_dir), "user_id", "change_id", USER_FIELDS)
    stored = spark.read.parquet(write_snapshot(starts, f"{run_dir(spark, 'user_version_history')}/starts"))
    following = stored.select("user_id", (F.col("version") - 1).alias("version"), F.col("changed_at").alias("valid_to"))
    return stored.join(following, ["user_id", "version"], "left").select(
        "user_id", "version", *USER_FIELDS, "changed_by", F.col("changed_at").alias("valid_from"), "valid_to")


def default_diff_times(changes: DataFrame) -> tuple[datetime, datetime]:
    """The midpoint of the change history and its last change time."""
    row = changes.agg(F.unix_micros(F.min("changed_at")).alias("a"),
                      F.unix_micros(F.max("changed_at")).alias("b")).first()
    epoch = datetime(1970, 1, 1)
    return (epoch + timedelta(microseconds=(row["a"] + row["b"]) // 2),
            epoch + timedelta(microseconds=row["b"]))


def user_snapshot_diff(spark: SparkSession, base_dir: str, t1: datetime | None = None,
                       t2: datetime | None = None) -> DataFrame:
    """Field-level differences between the users table at ``t1`` and at ``t2``."""
    changes = _changes(spark, base_dir)
    if t1 is None or t2 is None:
        t1, t2 = default_diff_times(changes)
    old = snapshot_at(changes, ["user_id"], "change_id", "changed_at", utc_instant(t1))
    new = snapshot_at(changes, ["user_id"], "change_id", "changed_at", utc_instant(t2))
    return audit_changes(old, new, ["user_id"], USER_FIELDS)


def audit_day_export(spark: SparkSession, base_dir: str, day: date | None = None) -> DataFrame:
    """One UTC day of audit rows (default: the last day with changes) as a headed CSV."""
    audit = audited(spark, base_dir)[1]
    day = day or latest_date(_changes(spark, base_dir), "changed_at")
    rows = audit_day(audit, day).select(*EXPORT_COLUMNS)
    path = write_csv(rows, f"{run_dir(spark, 'audit_day_export')}/users_audit_{day.isoformat()}.csv")
    return read_csv(spark, path, EXPORT_SCHEMA)


DAILY_AUDIT = ["id", "user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value"]


def run_audits(store: LastingTables, changes: DataFrame) -> None:
    """Audit every day of changes after the last one audited, and append to the lasting audit table.

    ``store`` has ``users_audit``, whose serial ids go on where the last run
    ended, and ``user_states``, each user's last state, so earlier changes are
    not read again. Each day's audit rows are also a headed CSV file by date.
    Several waiting days give what one run after the other gives; repeating the
    latest run adds nothing.
    """
    last = store.facts.get("last_day")
    day = utc_date("changed_at")
    pending = changes.filter(day > F.lit(last).cast("date")) if last else changes
    until = pending.agg(F.max(day)).first()[0]
    if until is None:
        return
    found, states = audit_since(store.read("user_states"), pending, "user_id", "change_id", USER_FIELDS)
    last_id = store.facts.get("last_id", 0)
    found = store.spark.read.schema(found.schema).parquet(write_snapshot(found, store.new_files("found")))
    files = {"users_audit": write_snapshot(number_rows(found, "place", last_id).select(*DAILY_AUDIT), store.new_files("users_audit"))}
    write_csv_by(store.spark.read.parquet(files["users_audit"]).withColumn("day", day), store.new_files("exports"), ["day"])
    store.commit(until.isoformat(), {"user_states": write_snapshot(states, store.new_files("user_states"))}, files,
                 {"last_day": until.isoformat(), "last_id": last_id + found.count()})


def audit_daily_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the change stream day by day into one lasting table with serial ids; returns that table."""
    store = LastingTables(spark, run_dir(spark, "audit_daily_runs"))
    run_audits(store, _changes(spark, base_dir))
    audit = store.read("users_audit")
    return spark.createDataFrame([], f"id BIGINT, {EXPORT_SCHEMA}") if audit is None else audit


_LAGGED = """
SELECT *, lag(name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(role) OVER w AS p_role
FROM user_changes WINDOW w AS (PARTITION BY user_id ORDER BY change_id)
"""

USER_AUDIT_APPLY_SQL = f"""
WITH c AS ({_LAGGED})
""" + "\nUNION ALL\n".join(
    f"SELECT change_id, user_id, '{f}' AS field_changed, p_{f} AS old_value, {f} AS new_value, "
    f"changed_by, changed_at FROM c WHERE op = 'update' AND p_{f} IS DISTINCT FROM {f}"
    for f in USER_FIELDS)

AUDIT_DAILY_RUNS_SQL = f"""
WITH c AS (SELECT *, lag(change_id) OVER (PARTITION BY user_id ORDER BY change_id) AS p_id FROM ({_LAGGED})),
a AS (
""" + "\nUNION ALL\n".join(
    f"SELECT change_id, {i} AS place, user_id, changed_at, changed_by, '{f}' AS field_changed, p_{f} AS old_value, {f} AS new_value "
    f"FROM c WHERE op = 'update' AND p_id IS NOT NULL AND p_{f} IS DISTINCT FROM {f}"
    for i, f in enumerate(USER_FIELDS)) + """
)
SELECT row_number() OVER (ORDER BY change_id, place) AS id, user_id, changed_at, changed_by, field_changed, old_value, new_value
FROM a
"""

USER_CURRENT_TABLE_SQL = """
SELECT user_id, name, email, role, changed_at AS updated_at FROM user_changes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) = 1
"""

USER_VERSION_HISTORY_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY change_id) AS n FROM ({_LAGGED})),
s AS (SELECT * FROM c WHERE n = 1 OR name IS DISTINCT FROM p_name OR email IS DISTINCT FROM p_email
                         OR role IS DISTINCT FROM p_role)
SELECT user_id, row_number() OVER w AS version, name, email, role, changed_by, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY user_id ORDER BY change_id)
"""

_TIMES = """
SELECT make_timestamp((epoch_us(MIN(changed_at)) + epoch_us(MAX(changed_at))) // 2) AS t1,
       make_timestamp(epoch_us(MAX(changed_at))) AS t2 FROM user_changes
"""

USER_SNAPSHOT_DIFF_SQL = f"""
WITH t AS ({_TIMES}),
s1 AS (SELECT user_id, name, email, role FROM user_changes, t
       WHERE timezone('UTC', changed_at) <= t.t1
       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) = 1),
s2 AS (SELECT user_id, name, email, role FROM user_changes, t
       WHERE timezone('UTC', changed_at) <= t.t2
       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) = 1)
""" + "\nUNION ALL\n".join(
    f"SELECT s1.user_id, '{f}' AS field_changed, s1.{f} AS old_value, s2.{f} AS new_value "
    f"FROM s1 JOIN s2 USING (user_id) WHERE s1.{f} IS DISTINCT FROM s2.{f}"
    for f in USER_FIELDS)

AUDIT_DAY_EXPORT_SQL = f"""
WITH a AS ({USER_AUDIT_APPLY_SQL}),
d AS (SELECT MAX(CAST(timezone('UTC', changed_at) AS DATE)) AS day FROM user_changes)
SELECT user_id, changed_at, changed_by, field_changed, old_value, new_value FROM a, d
WHERE CAST(timezone('UTC', changed_at) AS DATE) = d.day
"""


# Reference SQL over ``user_csv_stored``: the drops with each row's position in
# its file as ``_row`` (one file). The load-time column is left out.
_WS = UNICODE_WHITESPACE

USER_CSV_LOAD_STORED_SQL = f"""
WITH b AS (
  SELECT NULLIF(trim(id, '{_WS}'), '') AS id, NULLIF(trim(name, '{_WS}'), '') AS name,
         NULLIF(trim(age, '{_WS}'), '') AS age, NULLIF(trim(city, '{_WS}'), '') AS city, load_date, _row
  FROM user_csv_stored
), ok AS (
  SELECT TRY_CAST(id AS INTEGER) AS id, name, TRY_CAST(age AS INTEGER) AS age, city, load_date, _row FROM b
  WHERE id IS NOT NULL AND regexp_full_match(id, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(id AS INTEGER) IS NOT NULL
    AND name IS NOT NULL
    AND (age IS NULL OR (regexp_full_match(age, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(age AS INTEGER) IS NOT NULL))
)
SELECT id, name, age, city FROM ok
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, _row DESC) = 1
"""
