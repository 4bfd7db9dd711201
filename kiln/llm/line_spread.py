"""Removal of boilerplate: lines that many different sites carry.

Each line's sites are counted in a HyperLogLog sketch, whose size does not grow
with the number of sites. Only lines whose estimate is too close to the
threshold to decide are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Registers of a sketch as a power of two, and the relative standard error that they give.
SKETCH_BITS = 12
ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def boilerplate(lines: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` codes of a table (``line``, ``site``) found on ``min_sites`` different sites or more."""
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites")).withColumn(
        "sites", F.hll_sketch_estimate("sites"))
    margin = 1 + 4 * ERROR * min_sites
    near = spread.filter(F.abs(F.col("sites") - min_sites) <= margin).select("line")
    exact = (lines.join(near, "line", "left_semi").groupBy("line", "site").count()
             .groupBy("line").agg(F.count("site").alias("sites")))
    return (spread.filter(F.col("sites") > min_sites + margin).select("line")
            .union(exact.filter(F.col("sites") >= min_sites).select("line")))


def remove_boilerplate(documents: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """Drop lines that occur on ``min_sites`` sites or more from ``text``; one occurrence stays.

    The first occurrence is that in the smallest ``doc_id``, then the earliest
    line. Lines are compared without surrounding spaces; blank ones are never
    dropped. A null site adds nothing to a line's spread, and a null text stays
    null. All columns are kept, with ``n_lines`` and ``n_removed`` added (earlier
    columns of these names are replaced). Repeated rows are treated alike.
    """
    page = F.xxhash64("text")
    lines = (documents.select("doc_id", page.alias("page"), F.col(site).alias("site"), F.posexplode(_lines()).alias("at", "line"))
             .withColumn("line", F.trim("line")).filter("line <> ''").withColumn("line", F.xxhash64("line")))
    found = lines.join(boilerplate(lines, min_sites), "line").select("line", "doc_id", "page", "at")
    first = found.groupBy("line").agg(F.min(F.struct("doc_id", "at", "page")).alias("kept"))
    dropped = (found.join(first, "line").filter(~F.struct("doc_id", "at", "page").eqNullSafe(F.col("kept")))
               .groupBy(F.col("doc_id").alias("_doc"), F.col("page").alias("_page"))
               .agg(F.collect_set("at").alias("_dropped")))
    kept = F.array_join(F.filter(_lines(), lambda _, at: ~F.array_contains("_dropped", at)), "\n")
    joined = documents.drop("n_lines", "n_removed").join(
        dropped, F.col("doc_id").eqNullSafe(F.col("_doc")) & (page == F.col("_page")), "left")
    columns = [F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(c)
               for c in documents.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*columns, F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines())).alias("n_lines"),
                         F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_removed"))
