"""Shards of equal size whose documents are alike in their metadata: a k-d tree.

A node of the tree is split along the metadata column in which its documents
spread widest, at the weighted median of that column, until each leaf holds
one shard's bytes. Medians are found for all nodes of a level at once, by
histograms of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.tables import stored

# A coordinate has AXIS_BITS bits; equal coordinates are ordered by as many bits of the text's hash.
AXIS_BITS = 18
BUCKET_BITS = 12
# Copies of a text stay together up to this share of a shard.
HEAVY = 0.005
SLOT_BUCKETS = 256


def _coordinate(documents: DataFrame, column: str) -> Column:
    """The column on a scale of ``2 ** AXIS_BITS`` steps: numbers by magnitude, others by hash."""
    steps = 1 << AXIS_BITS
    if dict(documents.dtypes)[column] in ("tinyint", "smallint", "int", "bigint", "float", "double"):
        value = F.log2(F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0)) + 1) / 64
        return F.least(F.floor(value * steps), F.lit(steps - 1))
    return F.pmod(F.xxhash64(column), F.lit(steps))


def shard_by_metadata(documents: DataFrame, shards: int, columns: tuple[str, ...] = ("source", "lang", "n_chars")) -> DataFrame:
    """Deal ``doc_id``, ``text`` rows to shards of near-equal bytes, alike in ``columns``.

    A row's ``size`` is its text's UTF-8 bytes plus 16. Returns ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 without
    gaps in each shard). Copies of a text go to one shard unless they are more
    than half a hundredth of it. Null texts are empty but for their checksum,
    which is that of an empty text; null metadata is a value of its own.
    """
    axes = [f"axis{i}" for i in range(len(columns))]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = stored(documents.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("copy"),
        *(_coordinate(documents, c).alias(a) for c, a in zip(columns, axes))), "rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    most = max(1.0, HEAVY * total / shards)
    copies = rows.groupBy("copy").agg(F.ceil(F.sum("size") / most).alias("pieces"), *(F.min(a).alias(a) for a in axes))
    rows = rows.drop(*axes).join(copies, "copy").withColumn(
        "tie", F.when(F.col("pieces") > 1, F.xxhash64("copy", F.pmod(F.xxhash64("doc_id"), "pieces"))).otherwise(F.col("copy")))
    rows = rows.withColumn("tie", F.pmod("tie", F.lit(1 << AXIS_BITS))).withColumn("node", F.lit(0)).drop("copy", "pieces")

    leaves = {0: (0, shards)}  # node: its first shard and its number of shards
    while any(n > 1 for _, n in leaves.values()):
        rows = stored(rows, "nodes")
        cuts = _cuts(rows, axes, {k: (n // 2) / n for k, (_, n) in leaves.items() if n > 1})
        leaves = {k * 2 + side: (first + side * (n // 2), (n // 2, n - n // 2)[side]) if n > 1 else (first, n)
                  for k, (first, n) in leaves.items() for side in ((0, 1) if n > 1 else (0,))}
        rows = rows.join(F.broadcast(cuts), "node", "left").withColumn("node", F.col("node") * 2 + F.coalesce(
            (_key(axes) >= F.col("cut")).cast("int"), F.lit(0))).drop("axis", "cut")
    numbers = rows.sparkSession.createDataFrame([(k, first) for k, (first, _) in leaves.items()], "node int, shard int")
    return _with_slots(rows.join(F.broadcast(numbers), "node").select("doc_id", "size", "text_crc32", "shard"))


def _key(axes: list[str]) -> Column:
    """A row's place along its node's axis, ties told apart."""
    return F.element_at(F.array(*axes), F.col("axis") + 1) * (1 << AXIS_BITS) + F.col("tie")


def _cuts(rows: DataFrame, axes: list[str], shares: dict[int, float]) -> DataFrame:
    """For each node, its widest axis and the key below which ``shares`` of its bytes lie."""
    spread = rows.groupBy("node").agg(F.sum("size").alias("size"), *(
        (F.max(a) - F.min(a)).alias(a) for a in axes)).collect()
    state = {r.node: [max(range(len(axes)), key=lambda i: r[axes[i]]), 0, shares[r.node] * r["size"]]
             for r in spread if r.node in shares}
    spark = rows.sparkSession
    for level in range(2 * AXIS_BITS // BUCKET_BITS - 1, -1, -1):
        width = 1 << (level * BUCKET_BITS)
        nodes = spark.createDataFrame([(k, axis, low) for k, (axis, low, _) in state.items()], "node int, axis int, low long")
        bucket = F.floor((_key(axes) - F.col("low")) / width)
        counts = (rows.join(F.broadcast(nodes), "node").select("node", "size", bucket.alias("bucket"))
                  .filter(F.col("bucket").between(0, (1 << BUCKET_BITS) - 1)).groupBy("node", "bucket").agg(F.sum("size").alias("size")))
        found: dict[int, list] = {}
        for r in counts.collect():
            found.setdefault(r.node, []).append((r.bucket, r["size"]))
        for node, buckets in found.items():
            axis, low, goal = state[node]
            for number, weight in sorted(buckets):
                if weight >= goal:
                    # At the last level, the cut goes to the nearer side of the bucket.
                    after = level == 0 and goal > weight / 2
                    state[node] = [axis, low + (number + after) * width, goal]
                    break
                goal -= weight
    return spark.createDataFrame([(k, axis, low) for k, (axis, low, _) in state.items()], "node int, axis int, cut long")


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0, in buckets so that no task sorts a whole shard."""
    rows = stored(rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS))), "shards")
    order = Window.partitionBy("shard").orderBy("bucket")
    before = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(order) - F.col("n")).drop("n")
    slot = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")) - 1 + F.col("before")
    return rows.join(F.broadcast(before), ["shard", "bucket"]).select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
