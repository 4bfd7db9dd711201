"""Nearest vectors by cosine, from navigable small-world graphs over shards.

Each shard of vectors has its own hierarchical graph, kept as flat arrays of
neighbours. A query walks every shard's graph from its sparse upper levels
down, and the shards' results are merged. Many vectors are inserted or searched
in step, so the walk is array work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.tables import stored

# Neighbours of a vector on an upper level; the lowest level has twice as many.
DEGREE = 16
# Candidates that a walk keeps while building and while searching.
BUILD_WIDTH, SEARCH_WIDTH = 64, 240
# Vectors of a shard, and queries sent to all shards at once.
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 20_000
STEP = 256


def walk(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``width`` near nodes for each query and their similarities, best first; -1 where there are fewer."""
    n = len(queries)
    ids, near = np.full((n, width), -1, np.int32), np.full((n, width), -np.inf, np.float32)
    seen = np.ones((n, width), bool)
    some = min(entry.shape[1], width)
    ids[:, :some], seen[:, :some] = entry[:, :some], entry[:, :some] < 0
    near[:, :some] = np.where(seen[:, :some], -np.inf, np.einsum("qed,qd->qe", vectors[entry[:, :some]], queries))
    while True:
        best = np.where(seen, -np.inf, near).argmax(1)
        rows = np.flatnonzero(~seen[np.arange(n), best])
        if not len(rows):
            order = np.argsort(-near, 1)
            return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        seen[rows, best[rows]] = True
        found = links[ids[rows, best[rows]]]
        fresh = (found >= 0) & ~(found[:, :, None] == ids[rows][:, None]).any(2)
        score = np.where(fresh, np.einsum("qmd,qd->qm", vectors[found], queries[rows]), -np.inf)
        scores = np.hstack([near[rows], score])
        kept = np.argpartition(-scores, width - 1, 1)[:, :width]
        ids[rows] = np.take_along_axis(np.hstack([ids[rows], found]), kept, 1)
        near[rows] = np.take_along_axis(scores, kept, 1)
        seen[rows] = np.take_along_axis(np.hstack([seen[rows], ~fresh]), kept, 1)


def _diverse(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Of candidates sorted best first, those nearer to the node than to one already chosen, then the best others."""
    between = np.einsum("qad,qbd->qab", vectors[ids], vectors[ids])
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        shaded = (chosen & (between[:, i] > near[:, i, None])).any(1)
        chosen[:, i] = ~shaded & (near[:, i] > -np.inf) & (chosen.sum(1) < degree)
    rank = np.where(near == -np.inf, 2, np.where(chosen, 0, 1)) * ids.shape[1] + np.arange(ids.shape[1])
    order = np.argsort(rank, 1)[:, :degree]
    return np.where(np.take_along_axis(near, order, 1) > -np.inf, np.take_along_axis(ids, order, 1), -1)


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of each level, lowest first, for unit vectors.

    A level holds the first ``len(level)`` vectors, so callers should give them in random order.
    """
    sizes = [len(vectors)]
    while sizes[-1] > 2 * DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    levels = [np.full((n, DEGREE * (2 if i == 0 else 1)), -1, np.int32) for i, n in enumerate(sizes)]
    done = 1
    while done < len(vectors):
        new = np.arange(done, min(len(vectors), done + min(STEP, max(1, done // 4))))
        entry = np.zeros((len(new), 1), np.int32)
        for links in reversed(levels):
            if done >= len(links):
                entry = walk(links, vectors, vectors[new], entry, 1)[0]
                continue
            here = new[new < len(links)]
            ids, near = walk(links, vectors, vectors[new], entry, BUILD_WIDTH)
            entry = ids[:, :8]
            # Vectors inserted in the same step may be each other's neighbours.
            mutual = vectors[here] @ vectors[here].T
            mutual[np.arange(len(here)) <= np.arange(len(here))[:, None]] = -np.inf
            ids = np.hstack([ids[:len(here)], np.broadcast_to(here, mutual.shape)[:, :]])
            near = np.hstack([near[:len(here)], mutual])
            order = np.argsort(-near, 1)[:, :BUILD_WIDTH]
            links[here] = _padded(_diverse(vectors, np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1),
                                           links.shape[1]), links.shape[1])
            _link_back(links, vectors, here)
        done = new[-1] + 1
    return levels


def _padded(ids: np.ndarray, width: int) -> np.ndarray:
    return np.pad(ids, ((0, 0), (0, width - ids.shape[1])), constant_values=-1)


def _link_back(links: np.ndarray, vectors: np.ndarray, new: np.ndarray) -> None:
    """Add the new nodes to their neighbours' lists, which keep their most useful ones."""
    target, source = links[new].ravel(), np.repeat(new, links.shape[1])
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    if not len(nodes):
        return
    place = np.arange(len(target)) - np.repeat(first, count)
    more = np.full((len(nodes), count.max()), -1, np.int32)
    more[np.repeat(np.arange(len(nodes)), count), place] = source
    ids = np.hstack([links[nodes], more])
    twice = (more[:, :, None] == links[nodes][:, None]).any(2)
    near = np.einsum("nmd,nd->nm", vectors[ids], vectors[nodes])
    near[(ids < 0) | np.hstack([np.zeros((len(nodes), links.shape[1]), bool), twice])] = -np.inf
    order = np.argsort(-near, 1)[:, :2 * links.shape[1]]
    links[nodes] = _diverse(vectors, np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1), links.shape[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows ``vec_id``, ``embedding`` that have a direction: no null or non-finite component, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))


def build_index(embeddings: DataFrame, kept: int) -> DataFrame:
    """One graph for each shard of distinct vectors: ``ids``, ``vectors`` and ``levels``.

    Equal vectors are one node with its ``kept`` smallest ids: no query for
    fewer neighbours can want others.
    """
    rows = usable(embeddings)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = stored(rows.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= kept)
                   .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))

    def build(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(0).permutation(len(table))
        table = table.take(pa.array(order)).combine_chunks()
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        vectors = flat.reshape(len(table), -1)
        levels = build_graph(_unit(vectors))
        return pa.table({"ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "vectors": [np.ascontiguousarray(vectors).tobytes()],
                         "levels": pa.array([[level.tobytes() for level in levels]], pa.list_(pa.binary()))})

    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards))
    return stored(nodes.withColumn("shard", shard).groupBy("shard", F.size("embedding").alias("width")).applyInArrow(
        lambda table: build(table.select(["embedding", "ids"])), "ids array<array<long>>, vectors binary, levels array<binary>"), "graphs")


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``queries``, other than the row itself.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller id. Vectors without a direction, or of
    another length than the query, take no part. With fewer than ``k``
    candidates all of them are returned.
    """
    index = build_index(embeddings, k + 1)
    asked = stored(usable(queries).dropDuplicates(["vec_id"]), "queries")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        part = _search(index, np.array([r.vec_id for r in rows], np.int64), [r.embedding for r in rows], k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(index: DataFrame, query_ids: np.ndarray, queries: list[list[float]], k: int) -> DataFrame:
    """Each shard's nearest rows for one block of queries."""
    held = index.sparkSession.sparkContext.broadcast((query_ids, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_ids, all_queries = held.value
        for batch in batches:
            for row in range(len(batch)):
                ids = batch.column("ids")[row].as_py()
                vectors = np.frombuffer(batch.column("vectors")[row].as_buffer(), np.float64).reshape(len(ids), -1)
                same = [i for i, q in enumerate(all_queries) if len(q) == vectors.shape[1]]
                levels = [np.frombuffer(level.as_buffer(), np.int32).reshape(-1, DEGREE * (2 if i == 0 else 1))
                          for i, level in enumerate(batch.column("levels")[row])]
                units = _unit(vectors)
                for begin in range(0, len(same), STEP):
                    some = same[begin:begin + STEP]
                    yield answer(all_ids[some], np.array([all_queries[i] for i in some]), ids, vectors, units, levels)

    def answer(query_ids, queries, ids, vectors, units, levels) -> pa.RecordBatch:
        sought = _unit(queries)
        entry = np.zeros((len(sought), 1), np.int32)
        for links in levels[:0:-1]:
            entry = walk(links, units, sought, entry, 4)[0]
        near = walk(levels[0], units, sought, entry, SEARCH_WIDTH)[0][:, :2 * k + 2]
        result = []
        for query_id, query, nodes in zip(query_ids.tolist(), queries, near):
            nodes = nodes[nodes >= 0]
            cosine = vectors[nodes] @ query / (np.linalg.norm(vectors[nodes], axis=1) * np.linalg.norm(query))
            rows = [(-c, i) for c, node in zip(cosine.tolist(), nodes) for i in ids[node] if i != query_id]
            result += [(query_id, i, -c) for c, i in sorted(rows)[:k]]
        columns = zip(*result) if result else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                          ["query_id", "vec_id", "score"])

    return index.mapInArrow(search, "query_id long, vec_id long, score double")
