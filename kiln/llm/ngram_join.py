"""Documents whose sets of word n-grams are alike: a set-similarity join.

Two documents are linked when the Jaccard similarity of their n-gram sets
reaches a threshold. The join is exact and never compares all pairs:

* every set is sorted from the corpus' rarest n-gram to its most frequent one,
  and only a prefix is joined: two sets that are alike share an n-gram of it;
* equal sets count as one set, so copies are not compared with one another;
* the sets that share a prefix n-gram are compared with one of them (a star),
  not with each other. Sets that this leaves in different components are then
  compared directly, after length, positional and suffix filters;
* each pair is verified once on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import components, stored
from kiln.llm.words import SPACE, Words, mix, run_codes, slices, split_words, windows

# Text bytes handled at once: more take more memory.
TEXT_BYTES = 1 << 19
# Counters of the frequency sketch. More of them order rare n-grams better; any order is correct.
SKETCH = 1 << 20
SKETCH_BLOCK = 1 << 16
# Rows of one n-gram that one task links; a more frequent n-gram is dealt to several.
GROUP_ROWS = 50_000
# Distances to the earlier sets of a group that a set is compared with, besides the group's first.
# Groups of up to SMALL sets are so compared completely.
STEPS = (1, 2, 3, 4, 8, 16, 32, 64)
SMALL = 5
# Text hashes that are sent to all tasks (16 MB); more are joined by a shuffle.
SENT_HASHES = 1_000_000
# Ranges of n-gram codes whose counts bound the overlap of two sets.
RANGES = 64
# Columns of a set's parity bits, 64 in each.
PARITY = [f"parity_{k}" for k in range(8)]


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of every run of ``n`` words; a shorter text is one run, an empty one none."""
    begin, code = windows(words, n)
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < n))
    return (np.concatenate([words.row[begin], short]),
            np.concatenate([code, run_codes(words.code, words.first[short], words.first[short + 1])]))


def count_shingles(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """How often the n-grams of ``text`` occur in these batches, as blocks of the sketch."""
    counts = np.zeros(SKETCH, np.uint32)
    for part in slices(batches, size=TEXT_BYTES):
        _, code = shingles(split_words(part.column("text"), SPACE, lower=True), n)
        np.add.at(counts, (code % SKETCH).astype(np.int64), np.uint32(1))
    blocks = counts.reshape(-1, SKETCH_BLOCK)
    yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()),
                                      "counts": [b.tobytes() for b in blocks]})


def frequency_sketch(documents: DataFrame, n: int) -> np.ndarray:
    """How often n-grams occur, counted in ``SKETCH`` buckets of their codes.

    Its size is fixed, whatever the corpus, so the driver may hold it.
    """
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(sums), pa.int32()),
                                          "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_shingles(batches, n)

    schema = "block int, counts binary"
    rows = (documents.select("text").mapInArrow(count, schema)
            .repartition(SKETCH // SKETCH_BLOCK, "block").mapInArrow(total, schema).collect())
    sketch = np.zeros(SKETCH, np.int64)
    for row in rows:
        sketch[row.block * SKETCH_BLOCK:(row.block + 1) * SKETCH_BLOCK] = np.frombuffer(row.counts, np.int64)
    return sketch


def sign_sets(batches: Iterator[pa.RecordBatch], n: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of ``signatures`` for these batches; ``counts`` is the frequency sketch."""
    bits = 64 * len(PARITY)
    usual = 2 * int(counts.mean()) + 1
    for part in slices(batches, size=TEXT_BYTES):
        row, code = shingles(split_words(part.column("text"), SPACE, lower=True), n)
        often = counts[(code % SKETCH).astype(np.int64)]
        order = np.lexsort((code, often, row))
        row, code, often = row[order], code[order], often[order]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
        row, code, often = row[fresh], code[fresh], often[fresh]
        size = np.bincount(row, minlength=len(part))
        first = np.concatenate([[0], np.cumsum(size)])
        mixed = mix(code)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
        flips = np.bincount(row * bits + (mixed % bits).astype(np.int64), minlength=len(part) * bits)
        parity = np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(len(part), -1)
        identity = mix(sums[first[1:]] - sums[first[:-1]] + size.astype(np.uint64))
        kept = size - (percent * size + 99) // 100 + (size > 0)
        inside = np.arange(len(row)) - first[row] < kept[row]
        ends = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
        spread = np.maximum(often[inside] - usual, 0) // GROUP_ROWS + 1
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "n_shingles": size.astype(np.int64),
            "set_id": identity.view(np.int64), "text_hash": part.column("text_hash"),
            "prefix": pa.ListArray.from_arrays(ends, code[inside].view(np.int64)),
            "spread": pa.ListArray.from_arrays(ends, spread.astype(np.int32))}
            | {name: np.ascontiguousarray(parity[:, k]) for k, name in enumerate(PARITY)})


def signatures(documents: DataFrame, n: int, percent: int, sketch: np.ndarray) -> DataFrame:
    """Per document: set size, an identity of the set, and its prefix in rare-first order.

    ``spread`` holds, for each n-gram of the prefix, the number of groups its rows are dealt to.
    Each n-gram of the set flips one of the parity bits, so two sets differ in at least
    as many n-grams as bits.
    """
    held = documents.sparkSession.sparkContext.broadcast(sketch)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sign_sets(batches, n, percent, held.value)

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_id long, text_hash long, prefix array<long>, spread array<int>, "
        + ", ".join(f"{name} long" for name in PARITY))


def _stars(rows: DataFrame, percent: int) -> DataFrame:
    """Within each ``(gram, part)``, the few sets (``near``) that every set is to be compared with.

    They are the group's first set and those ``STEPS`` before it in order, if
    length and position let the two be alike. A group of alike sets so hangs
    together after a number of comparisons in proportion to its size. Sets
    that can be like no other of their group are left out. ``first`` marks a
    group's first set. Rows stream through, so a group need not fit in memory.
    """
    fields = ["gram", "part", "spread", "size", "place", "set_id"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, broken = None, None
        for batch in batches:
            got = [batch.column(f).to_numpy() for f in fields]
            if held is not None:
                got = [np.concatenate(pair) for pair in zip(held, got)]
            last = got[0][-1], got[1][-1]
            cut = np.flatnonzero((got[0] != last[0]) | (got[1] != last[1]))
            cut = cut[-1] + 1 if len(cut) else 0
            if not cut and len(got[0]) > GROUP_ROWS:
                yield from compare(got, last)
                held, broken = None, last
                continue
            held = [g[cut:] for g in got]
            if cut:
                yield from compare([g[:cut] for g in got], broken)
        if held is not None:
            yield from compare(held, broken)

    def compare(got: list[np.ndarray], broken: tuple | None) -> Iterator[pa.RecordBatch]:
        """``broken`` names a group of which these rows are not all."""
        fresh = np.ones(len(got[0]), bool)
        fresh[1:] = np.any([got[k][1:] != got[k][:-1] for k in (0, 1, 5)], axis=0)
        gram, part, spread, size, place, set_id = got = [g[fresh] for g in got]
        start = np.ones(len(gram), bool)
        start[1:] = (gram[1:] != gram[:-1]) | (part[1:] != part[:-1])
        begins = np.flatnonzero(start)
        count = np.diff(np.append(begins, len(gram)))
        large = (count > SMALL) | (spread[begins] > 1)
        if broken is not None:
            large |= (gram[begins] == broken[0]) & (part[begins] == broken[1])
        kept = np.repeat(large | (count > 1), count)
        begin, large = np.repeat(begins, count), np.repeat(large, count)
        at = np.arange(len(gram))
        others = np.stack([np.maximum(at - step, begin) for step in STEPS] + [begin], 1)
        alike = _may_be_alike(size[:, None], place[:, None], size[others], place[others], percent) & (others != at[:, None])
        partner = np.zeros(len(gram), bool)
        partner[others[alike]] = True
        kept &= large | partner | alike.any(1)
        if kept.any():
            columns = {f: g[kept] for f, g in zip(fields, got)} | {"first": start[kept]}
            columns["near"] = pa.ListArray.from_arrays(np.cumsum(np.append(0, alike[kept].sum(1))).astype(np.int32),
                                                       set_id[others[kept][alike[kept]]])
            yield pa.RecordBatch.from_pydict(columns)

    return (rows.repartition("gram", "part").sortWithinPartitions("gram", "part", "set_id")
            .mapInArrow(link, "gram long, part int, spread int, size long, place int, set_id long, first boolean, near array<long>"))


def _may_be_alike(size, place, other_size, other_place, percent: int):
    """Length and positional filter for two sets that share an n-gram at these places.

    At the first n-gram that two sets share in rare-first order, what follows
    bounds their overlap. Two alike sets therefore pass at one n-gram at least.
    """
    shared = np.minimum(size - place, other_size - other_place)
    return ((100 * np.minimum(size, other_size) >= percent * np.maximum(size, other_size))
            & ((100 + percent) * shared >= percent * (size + other_size)))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets reach the threshold, compared on their whole sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("codes_a"), batch.column("codes_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                # The smallest overlap i with 100 * i >= percent * (x + y - i).
                least = -(-percent * (len(x) + len(y)) // (100 + percent))
                alike.append(min(len(x), len(y)) >= least and _overlap_bound(x, y) >= least
                             and len(np.intersect1d(x, y, assume_unique=True)) >= least)
            yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b")}).filter(
                pa.array(alike, pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col("codes").alias("codes_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("codes").alias("codes_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "codes_a", "codes_b").mapInArrow(
        compare, "a long, b long")


def _overlap_bound(x: np.ndarray, y: np.ndarray) -> int:
    """Most codes that two sorted sets can share, from their counts in ranges of codes."""
    edges = np.arange(1, RANGES, dtype=np.uint64) << np.uint64(58)
    in_x, in_y = (np.diff(np.searchsorted(s, edges), prepend=0, append=len(s)) for s in (x, y))
    return int(np.minimum(in_x, in_y).sum())


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose parity bits leave room for the threshold."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"), *[
            F.col(name).alias(f"{name}_{side}") for name in PARITY]), side)
    differing = sum((F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))) for name in PARITY), F.lit(0))
    return pairs.filter((100 + percent) * differing <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _whole_sets(documents: DataFrame, pairs: DataFrame, sets: DataFrame, n: int) -> DataFrame:
    """``set_id`` and the sorted codes of its n-grams for every set in ``pairs``, each read from one text."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=TEXT_BYTES):
            row, code = shingles(split_words(part.column("text"), SPACE, lower=True), n)
            order = np.argsort(row, kind="stable")
            bounds = np.searchsorted(row[order], np.arange(len(part) + 1))
            code = code[order]
            yield pa.RecordBatch.from_pydict({
                "set_id": part.column("set_id"),
                "codes": pa.array([np.unique(code[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(
        sets.select("set_id", "text_hash"), "set_id"), "wanted")
    # Few texts are wanted as a rule. Sent to all tasks, their hashes spare the others a shuffle.
    if wanted.count() <= SENT_HASHES:
        wanted = F.broadcast(wanted)
    return (documents.select("text", F.xxhash64("text").alias("text_hash")).join(wanted, "text_hash")
            .select("set_id", "text").dropDuplicates(["set_id"]).mapInArrow(build, "set_id long, codes binary"))


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents with alike n-gram sets, from ``doc_id`` and ``text``.

    Two documents are linked when ``100 * |intersection| >= percent * |union|``
    for their sets of runs of ``n`` words (A-Z lower-cased, split at ASCII
    white space). A text of fewer words is one run. A null or empty text has
    no set and no links. A null ``doc_id`` links like others. Returns per document ``doc_id``, ``n_shingles`` (the
    set's size) and ``component_id``, the smallest ``doc_id`` it can reach by
    links, itself included. Repeated rows are returned as often as given; an
    empty table gives no rows; other columns are ignored.
    """
    sketch = frequency_sketch(documents, n)
    signed = stored(signatures(documents, n, percent, sketch), "signatures")
    # Equal sets have equal parity bits.
    sets = signed.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash"), F.min("n_shingles").alias("size"), *[F.min(name).alias(name) for name in PARITY])
    rows = (signed.select("set_id", F.col("n_shingles").alias("size"),
                          F.posexplode(F.arrays_zip("prefix", "spread")).alias("place", "gram"))
            .select(F.col("gram.prefix").alias("gram"), F.pmod("set_id", "gram.spread").cast("int").alias("part"),
                    "gram.spread", "size", "place", "set_id"))
    members = stored(_stars(rows, percent), "shared")
    # One more star joins the first sets of an n-gram that was dealt to several groups.
    firsts = members.filter("spread > 1 and first").withColumn("part", F.lit(0)).drop("first", "near")
    pairs = members.union(_stars(firsts, percent)).select("set_id", F.explode("near").alias("other")).select(
        F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()
    compared = stored(pairs, "pairs")

    def alike(pairs: DataFrame) -> DataFrame:
        return stored(_verified(pairs, stored(_whole_sets(documents, pairs, sets, n), "sets"), percent), "alike")

    links = alike(stored(_likely(compared, sets, percent), "likely"))
    joined = stored(components(links), "components")
    more = alike(stored(_open_pairs(members, joined, compared, sets, percent), "pairs"))
    named = _smallest_documents(sets, stored(components(links.union(more)), "components"))
    return (signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _open_pairs(members: DataFrame, joined: DataFrame, compared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a prefix n-gram, may be alike, and are not yet connected or compared.

    The parity bits rule pairs out inside the join, so sets that only share a
    frequent passage are not paired with one another.
    """
    known = members.select("gram", "size", "place", "set_id").join(
        joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    mixed = known.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
        "low < high").select("gram")
    known = known.join(mixed, "gram").join(sets.select("set_id", *PARITY), "set_id")
    x, y = known.alias("x"), known.alias("y")
    # The filters of _may_be_alike, as columns.
    shared = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    differing = sum((F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}"))) for name in PARITY), F.lit(0))
    found = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.set_id") < F.col("y.set_id"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
                   & ((100 + percent) * shared >= percent * (F.col("x.size") + F.col("y.size")))
                   & ((100 + percent) * differing <= (100 - percent) * (F.col("x.size") + F.col("y.size"))))
    return found.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct().join(
        compared, ["a", "b"], "left_anti")


def _smallest_documents(sets: DataFrame, joined: DataFrame) -> DataFrame:
    """For every set, the smallest document of its component."""
    known = sets.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    return known.select("set_id", "component").join(
        known.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").drop("component")
