"""Analytics jobs over the star-schema tables: dimension counts, extremes, thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import analytics as an
from kiln.operators.relational import count_by_dimension, filter_above
from kiln.sources import read_table

DIMENSION_MATCH_COUNTS_SQL = """
SELECT n.n_regionkey, COUNT(*)::BIGINT AS joined_rows, COUNT(c.c_custkey)::BIGINT AS matched_rows
FROM nation n LEFT JOIN customer c ON n.n_nationkey = c.c_nationkey GROUP BY n.n_regionkey
"""

EXTREME_ROWS_SQL = """
(SELECT 'lowest' AS kind, c_custkey, c_acctbal AS value FROM customer WHERE c_acctbal IS NOT NULL
 ORDER BY c_acctbal, c_custkey LIMIT 5)
UNION ALL
(SELECT 'highest' AS kind, c_custkey, c_acctbal AS value FROM customer WHERE c_acctbal IS NOT NULL
 ORDER BY c_acctbal DESC, c_custkey LIMIT 5)
"""

ROWS_ABOVE_THRESHOLD_SQL = """
SELECT event_id, user_id, value FROM events WHERE value > 3.5
"""


def dimension_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nations left-joined to customers, counted per region (joined and matched rows)."""
    nation = read_table(spark, base_dir, "nation")
    customer = read_table(spark, base_dir, "customer")
    return count_by_dimension(nation, customer, [("n_nationkey", "c_nationkey")], ["n_regionkey"])


def extreme_rows(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The customers with the five lowest and five highest account balances."""
    customer = read_table(spark, base_dir, "customer").select(
        "c_custkey", F.col("c_acctbal").alias("value"))
    return an.extreme_rows(customer, "value", k, ["c_custkey"]).select("kind", "c_custkey", "value")


def rows_above_threshold(spark: SparkSession, base_dir: str, threshold: float = 3.5) -> DataFrame:
    """Events whose value is strictly above ``threshold``, best first."""
    events = read_table(spark, base_dir, "events").select("event_id", "user_id", "value")
    return filter_above(events, {"value": threshold}, [F.col("value").desc()])
