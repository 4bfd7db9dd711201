"""Jobs over collected log lines: web access logs and sensor readings.

``log_lines(log_name, ingested_at, line)`` holds both kinds; each job
filters its kind first, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import logs as lg
from kiln.operators.relational import filter_above
from kiln.session import run_dir
from kiln.sources import read_table, write_snapshot

WEB, SENSOR = "web", "sensor"

# The reference SQL's engine has no lookahead, so here the quoted request ends at any quote.
_ACCESS = r"""'^([^ ]+) - - \[([^"]*)\] "([^"]*)" ([0-9]{3}) ([0-9]+)'"""

ACCESS_LOG_PARSE_SQL = f"""
SELECT regexp_extract(line, {_ACCESS}, 1) AS ip,
       regexp_extract(line, {_ACCESS}, 3) AS request,
       CAST(regexp_extract(line, {_ACCESS}, 4) AS INTEGER) AS status,
       TRY_CAST(regexp_extract(line, {_ACCESS}, 5) AS BIGINT) AS bytes
FROM log_lines WHERE log_name = 'web' AND regexp_matches(line, {_ACCESS})
"""

ACCESS_TRAFFIC_SUMMARY_SQL = f"""
SELECT COUNT(*)::BIGINT AS requests, ROUND_EVEN(AVG(bytes), 0)::BIGINT AS avg_bytes,
       COUNT(DISTINCT ip)::BIGINT AS distinct_ips
FROM ({ACCESS_LOG_PARSE_SQL})
"""

ACCESS_STATUS_COUNTS_SQL = f"""
SELECT status, COUNT(*)::BIGINT AS requests FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY status
"""

ACCESS_SUCCESS_RATE_SQL = f"""
SELECT COUNT(*) FILTER (WHERE status = 200)::BIGINT AS success_count, COUNT(*)::BIGINT AS total_count,
       COALESCE(ROUND_EVEN(COUNT(*) FILTER (WHERE status = 200) * 100.0::DOUBLE
                           / NULLIF(COUNT(*), 0), 1), 0.0) AS success_pct
FROM ({ACCESS_LOG_PARSE_SQL})
"""

_TOKENS = f"""
SELECT list_filter(regexp_split_to_array(request, '\\s+'), lambda t: t <> '') AS t
FROM ({ACCESS_LOG_PARSE_SQL})
"""

ACCESS_TOP_ENDPOINTS_SQL = f"""
SELECT t[2] AS endpoint, COUNT(*)::BIGINT AS requests FROM ({_TOKENS})
WHERE len(t) >= 2 GROUP BY 1 ORDER BY requests DESC, endpoint LIMIT 5
"""

ACCESS_METHOD_COUNTS_SQL = f"""
SELECT t[1] AS method, COUNT(*)::BIGINT AS requests FROM ({_TOKENS})
WHERE len(t) >= 2 GROUP BY 1
"""

SENSOR_LOG_PARSE_SQL = """
WITH p AS (
  SELECT string_split(line, '|') AS f FROM log_lines WHERE log_name = 'sensor'
), q AS (
  SELECT f, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts FROM p WHERE len(f) = 6
)
SELECT ts, f[2] AS sensor_id,
       CASE WHEN f[3] = 'NULL' THEN NULL ELSE TRY_CAST(f[3] AS DOUBLE) END AS temperature,
       CASE WHEN f[4] = 'NULL' THEN NULL ELSE TRY_CAST(f[4] AS DOUBLE) END AS pressure,
       f[5] AS status,
       CASE WHEN f[6] = 'NULL' THEN NULL ELSE f[6] END AS error_code
FROM q WHERE ts IS NOT NULL
"""

SENSOR_LOG_REJECTS_SQL = """
SELECT line FROM log_lines
WHERE log_name = 'sensor' AND (len(string_split(line, '|')) <> 6
      OR try_strptime(string_split(line, '|')[1], '%Y-%m-%d %H:%M:%S') IS NULL)
"""

SENSOR_STATUS_COUNTS_SQL = f"""
SELECT status, COUNT(*)::BIGINT AS readings FROM ({SENSOR_LOG_PARSE_SQL}) GROUP BY status
"""

SENSOR_ERROR_COUNTS_SQL = f"""
SELECT sensor_id, COUNT(*)::BIGINT AS errors FROM ({SENSOR_LOG_PARSE_SQL})
WHERE status = 'ERROR' GROUP BY sensor_id
"""

SENSOR_ERROR_CODE_COUNTS_SQL = f"""
SELECT error_code, COUNT(*)::BIGINT AS readings FROM ({SENSOR_LOG_PARSE_SQL})
WHERE error_code IS NOT NULL GROUP BY error_code
"""

SENSOR_TEMPERATURE_STATS_SQL = f"""
SELECT COUNT(temperature)::BIGINT AS readings, ROUND_EVEN(AVG(temperature), 2) AS avg_temperature,
       MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature,
       STDDEV_POP(temperature) AS stddev_temperature
FROM ({SENSOR_LOG_PARSE_SQL})
"""

SENSOR_HOT_READINGS_SQL = f"""
SELECT * FROM ({SENSOR_LOG_PARSE_SQL}) WHERE temperature > 26 AND pressure > 10
"""


SENSOR_INCIDENTS_SQL = f"""
WITH m AS (
  SELECT sensor_id, ts, COUNT(*) FILTER (status = 'ERROR') AS errors,
         list(error_code) FILTER (status = 'ERROR' AND error_code IS NOT NULL) AS codes
  FROM ({SENSOR_LOG_PARSE_SQL}) GROUP BY ALL
), s AS (
  SELECT *, errors > 0 AND COALESCE(lag(errors) OVER (PARTITION BY sensor_id ORDER BY ts), 0) = 0 AS start FROM m
), n AS (
  SELECT *, SUM(start::INT) OVER (PARTITION BY sensor_id ORDER BY ts) AS incident FROM s
)
SELECT sensor_id, timezone('UTC', MIN(ts) FILTER (errors > 0)) AS started_at, timezone('UTC', MAX(ts) FILTER (errors > 0)) AS ended_at,
       timezone('UTC', MIN(ts) FILTER (errors = 0)) AS recovered_at, SUM(errors)::BIGINT AS error_readings,
       COALESCE(list_sort(list_distinct(flatten(list(codes) FILTER (codes IS NOT NULL)))), []) AS error_codes
FROM n WHERE incident > 0 GROUP BY sensor_id, incident
"""


def _lines(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    lines = read_table(spark, base_dir, "log_lines").filter(F.col("log_name") == kind)
    return lines.select("ingested_at", "line")


def access_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web access lines parsed to (ip, request, status, bytes); non-matching lines dropped."""
    return lg.parse_access_log(_lines(spark, base_dir, WEB))


def access_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, mean response size and distinct client IPs."""
    return lg.traffic_summary(access_log_parse(spark, base_dir))


def access_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per HTTP status."""
    return lg.status_counts(access_log_parse(spark, base_dir))


def access_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of requests with status 200."""
    return lg.success_rate(access_log_parse(spark, base_dir))


def access_top_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most requested endpoints."""
    return lg.top_endpoints(access_log_parse(spark, base_dir), 5)


def access_method_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per HTTP method."""
    return lg.method_counts(access_log_parse(spark, base_dir))


def sensor_readings(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed sensor readings and the malformed sensor lines."""
    return lg.parse_sensor_log(_lines(spark, base_dir, SENSOR))


def sensor_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse sensor lines; malformed lines are written aside with their text."""
    parsed, rejected = sensor_readings(spark, base_dir)
    write_snapshot(rejected, f"{run_dir(spark, 'sensor_log_parse')}/rejected_lines")
    return parsed


def sensor_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor lines set aside by the parser (wrong field count or time), with their text."""
    return sensor_readings(spark, base_dir)[1]


def sensor_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per status."""
    return lg.status_readings(sensor_readings(spark, base_dir)[0])


def sensor_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERROR readings per sensor."""
    return lg.sensor_error_counts(sensor_readings(spark, base_dir)[0])


def sensor_error_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per error code at any status."""
    return lg.error_code_counts(sensor_readings(spark, base_dir)[0])


def sensor_temperature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, min, max and population stdev of temperature."""
    return lg.temperature_stats(sensor_readings(spark, base_dir)[0])


def sensor_hot_readings(spark: SparkSession, base_dir: str, temperature: float = 26,
                        pressure: float = 10) -> DataFrame:
    """Readings strictly above both thresholds."""
    readings = sensor_readings(spark, base_dir)[0]
    return filter_above(readings, {"temperature": temperature, "pressure": pressure})


def sensor_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken stretches of ERROR readings per sensor, with their codes and the time of recovery."""
    return lg.sensor_incidents(sensor_readings(spark, base_dir)[0])
