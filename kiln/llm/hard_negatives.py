"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Scores are inner products of whole numbers, computed exactly. Several candidates
share one wide number: their components, made non-negative, stand in separate
fields of it, so one multiplication serves them all and the fields of the sum
are their scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.tables import stored

# Candidates and anchors that one task multiplies with each other.
BLOCK_ROWS = 8192
# Anchors multiplied at once within a block.
STEP = 256
# A double holds whole numbers of this many bits exactly.
WIDE_BITS = 53


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of 64-bit integers. Results must fit in 64 bits."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    span_a, span_r = int(anchors.max()) - low_a, int(rows.max()) - low_r
    field = (anchors.shape[1] * span_a * span_r).bit_length()
    if field > WIDE_BITS:
        # Multiply the upper and lower halves of the wider side's components apart.
        if span_a > span_r:
            return inner_products(rows, anchors).T
        half = max(1, span_r.bit_length() // 2)
        return (inner_products(anchors, rows >> half) << half) + inner_products(anchors, rows & ((1 << half) - 1))
    count = max(1, WIDE_BITS // max(1, field))
    biased = np.pad(rows - low_r, ((0, -len(rows) % count), (0, 0))).reshape(-1, count, rows.shape[1])
    wide = (biased << (field * np.arange(count))[:, None]).sum(1).astype(np.float64)
    sums = ((anchors - low_a).astype(np.float64) @ wide.T).astype(np.int64)
    fields = sums[:, :, None] >> (field * np.arange(count)) & ((1 << field) - 1)
    scores = fields.reshape(len(anchors), -1)[:, :len(rows)]
    # What the biases have added.
    return scores + low_r * anchors.sum(1)[:, None] + low_a * (rows - low_r).sum(1)


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` with each component ``x`` as ``floor(scale * x)``.

    Rows without an id, label or vector, or with a null or non-finite component,
    are left out. Of several rows with one id, that of the smallest label, then
    vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (rows.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def _in_blocks(candidates: DataFrame, anchors: DataFrame, answer, schema: str) -> DataFrame:
    """``answer(anchors, candidates)`` for every block of anchors with every block of candidates of the same width."""
    counts = [max(1, -(-df.count() // BLOCK_ROWS)) for df in (candidates, anchors)]

    def numbered(df: DataFrame, own: int, other: int, names: list[str]) -> DataFrame:
        block = F.pmod(F.xxhash64("vector"), F.lit(counts[own])) if own == 0 else F.pmod(F.xxhash64("vec_id"), F.lit(counts[own]))
        return df.withColumns({names[own]: block, "width": F.size("vector")}).withColumn(
            names[other], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(counts[other] - 1).cast("long"))))

    keys = ["row_block", "anchor_block"]
    left, right = numbered(anchors, 1, 0, keys), numbered(candidates, 0, 1, keys)
    return left.groupBy(*keys, "width").cogroup(right.groupBy(*keys, "width")).applyInArrow(answer, schema)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), -1) if len(flat) else np.zeros((len(table), 0), np.int64)


class _Candidates:
    """A block of distinct vectors, each with its smallest ids."""

    def __init__(self, table: pa.Table) -> None:
        lists = table["ids"].combine_chunks()
        self.ids, self.first = lists.flatten().to_numpy(), np.append(0, np.cumsum(np.diff(lists.offsets.to_numpy())))
        self.labels, self.vectors = table["label"].to_numpy(), _matrix(table)

    def best(self, scores: np.ndarray, wanted: np.ndarray, anchor_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Anchor number, id and score of each anchor's ``k`` best ids among the vectors ``wanted``, itself excluded."""
        row, column = np.nonzero(wanted)
        count = np.diff(self.first)[column]
        place = np.arange(count.sum()) + np.repeat(self.first[column] - (np.cumsum(count) - count), count)
        row, score, ids = np.repeat(row, count), np.repeat(scores[row, column], count), self.ids[place]
        other = ids != anchor_ids[row]
        row, score, ids = row[other], score[other], ids[other]
        order = np.lexsort((ids, -score, row))
        row, score, ids = row[order], score[order], ids[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[kept], ids[kept], score[kept]


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k``-th largest score; the least where there are fewer."""
    k = min(k, scores.shape[1])
    return np.partition(scores, scores.shape[1] - k, 1)[:, scores.shape[1] - k, None]


def _table(schema: list[str], parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(schema)
    return pa.table(dict(zip(schema, columns)), pa.schema([(name, pa.int64()) for name in schema]))


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, scale: int = 256,
                   least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best rows of other labels below it.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a
    condition on ``vec_id``. A negative scores from ``least`` to ``most`` % of the
    positive's score. Higher scores come first, equal ones by smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; pairs without a negative have no
    row. See :func:`whole_vectors` for rows that take no part; vectors of another
    length than the anchor's are no candidates. Other columns are ignored.
    """
    rows = stored(whole_vectors(embeddings, scale), "whole_vectors")
    # Equal vectors score alike, so none but the smallest ids of each can be among the best.
    kept = max(positives + 1, negatives)
    order = Window.partitionBy("label", "vector").orderBy("vec_id")
    distinct = stored(rows.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= kept)
                      .groupBy("label", "vector").agg(F.collect_list("vec_id").alias("ids")), "distinct_vectors")
    asked = rows.filter(anchors)

    def same_label(anchors: pa.Table, table: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(table):
            candidates, ids, labels, vectors = _Candidates(table), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors)
            for label in np.intersect1d(labels, candidates.labels):
                columns = np.flatnonzero(candidates.labels == label)
                members = np.flatnonzero(labels == label)
                for begin in range(0, len(members), STEP):
                    some = members[begin:begin + STEP]
                    scores = inner_products(vectors[some], candidates.vectors[columns])
                    wanted = np.zeros((len(some), len(table)), bool)
                    wanted[:, columns] = scores >= _kth_best(scores, positives + 1)
                    every = np.zeros(wanted.shape, np.int64)
                    every[:, columns] = scores
                    row, other, score = candidates.best(every, wanted, ids[some], positives)
                    found.append((ids[some][row], other, score))
        return _table(["vec_id", "positive_id", "positive_score"], found)

    near = _in_blocks(distinct, asked, same_label, "vec_id long, positive_id long, positive_score long")
    best = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (near.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= positives)
            .groupBy("vec_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")))

    def other_label(anchors: pa.Table, table: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(table):
            candidates, ids, labels, vectors = _Candidates(table), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors)
            lists = anchors["positive_ids"].combine_chunks()
            first, count = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py(), lists.value_lengths().to_numpy()
            positive_ids, positive_scores = lists.flatten().to_numpy(), anchors["positive_scores"].combine_chunks().flatten().to_numpy()
            for begin in range(0, len(ids), STEP):
                some = slice(begin, begin + STEP)
                scores = inner_products(vectors[some], candidates.vectors)
                other = labels[some, None] != candidates.labels
                for k in range(int(count[some].max())):
                    has = np.flatnonzero(count[some] > k)
                    place = first[some][has] + k
                    positive = positive_scores[place]
                    low, high = -(-positive * least // 100), positive * most // 100
                    inside = other[has] & (scores[has] >= low[:, None]) & (scores[has] <= high[:, None])
                    fit = np.where(inside, scores[has], np.iinfo(np.int64).min)
                    row, negative, score = candidates.best(fit, inside & (fit >= _kth_best(fit, negatives)), ids[some][has], negatives)
                    found.append((ids[some][has][row], positive_ids[place][row], negative, positive[row], score))
        return _table(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], found)

    below = _in_blocks(distinct, stored(asked.join(near, "vec_id"), "anchors"), other_label,
                       "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return below.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
