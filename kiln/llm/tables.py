"""Tables written between steps, and connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import run_dir


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then depend on the files alone, so a lost executor costs no
    earlier step, and a table that is used twice is computed once. Files hold at
    most ``file_rows`` rows, if given: a reader takes thousands of rows of a file
    at once, which is too much where each has megabytes.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links ``a``, ``b``.

    Alternating stars: every node hangs its larger neighbours on its smallest
    one, then itself and its smaller neighbours on the smallest of them. Each
    pass is a few joins and sums that combine before the shuffle, so a node
    with very many links is no single task's work. Nodes without links to
    another node are absent.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(low, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(low).distinct(), "links")
