"""Removal of long passages that occur more than once in a corpus.

Matches are seeded and extended. Every run of ``length`` words has one anchor,
its seed of smallest hash, chosen by content alone: equal runs have equal
anchors. Neighbouring runs mostly share theirs. Documents meet where anchors
are equal, and the stretch around an anchor is extended word by word as far as
its runs occur elsewhere. No pairs of documents are formed, so a passage in
very many documents costs no more than as many single ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.bpe import spans
from kiln.llm.tables import stored
from kiln.llm.words import SPACE, Words, run_codes, slices, split_words, windows

# A seed's share of the words of a run. Longer seeds occur more rarely outside repeated passages.
SEED_SHARE = 0.6
# Bits of the filter that repeated seeds pass. Others may pass too, which costs rows but changes nothing.
FILTER_BITS = 1 << 26
FILTER_BLOCKS = 16


def _stretches(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors' seeds, the first and number of runs that each one stands for, and all runs' hashes.

    A stretch's runs begin at ``begin``, ``begin + 1`` and so on.
    """
    seed_words = int(SEED_SHARE * length)
    start, code = windows(words, length)
    seeds = np.full(len(words.code), np.iinfo(np.uint64).max, np.uint64)
    at, seed = windows(words, seed_words)
    seeds[at] = seed
    choices = length - seed_words + 1
    if not len(start):
        return np.zeros(0, np.uint64), start, start, code
    anchor = start + np.lib.stride_tricks.sliding_window_view(seeds, choices)[start].argmin(1)
    fresh = np.ones(len(start), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(fresh)
    return seeds[anchor[first]], first, np.diff(np.append(first, len(start))), code


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Two bits for each slot of seed hashes: one if a seed is repeated, the other if its stretches differ.

    Its size is fixed, so every task may hold it.
    """
    block = FILTER_BITS // FILTER_BLOCKS

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked: dict[int, np.ndarray] = {}
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            for b in np.unique(bit // block).tolist():
                marked.setdefault(b, np.zeros(block, bool))[bit[bit // block == b] % block] = True
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(marked), pa.int32()),
                                          "bits": pa.array([np.packbits(m).tobytes() for m in marked.values()], pa.binary())})

    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    marks = seeds.select((F.col("seed").bitwiseAND(FILTER_BITS // 2 - 1) * 2 + F.col("differ").cast("int")).alias("bit"))
    for row in marks.repartition(FILTER_BLOCKS, F.floor(F.col("bit") / block)).mapInArrow(mark, "block int, bits binary").collect():
        bits[row.block * block // 8:(row.block + 1) * block // 8] |= np.frombuffer(row.bits, np.uint8)
    return bits


def _is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def repeated_stretches(documents: DataFrame, length: int) -> DataFrame:
    """Where runs of ``length`` words begin that also occur elsewhere, by ``doc_id`` and ``text_hash``.

    ``stretches`` lists pairs of a word's place and a bit mask: bit ``i`` says
    that the run which begins ``i`` words on is repeated. All runs of a stretch
    that occurs twice are repeated. Single runs are compared only where
    different stretches have the same seed.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            seed, first, count, code = _stretches(split_words(part.column("text"), SPACE), length)
            yield pa.RecordBatch.from_pydict({"seed": seed.view(np.int64),
                                              "stretch": run_codes(code, first, first + count).view(np.int64)})

    seeds = documents.select("text").mapInArrow(anchors, "seed long, stretch long").groupBy("seed").agg(
        F.count("*").alias("n"), (F.min("stretch") < F.max("stretch")).alias("differ")).filter("n > 1")
    held = documents.sparkSession.sparkContext.broadcast(_seed_filter(seeds))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"), SPACE)
            seed, first, count, code = _stretches(words, length)
            slot = (seed & np.uint64(FILTER_BITS // 2 - 1)).astype(np.int64) * 2
            differ = _is_set(held.value, slot + 1)
            kept = differ | _is_set(held.value, slot)
            first, count, differ = first[kept], count[kept], differ[kept]
            begin = windows(words, length)[0][first]
            row = words.row[begin] if len(begin) else begin
            listed = np.where(differ, count, 0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(row)), "text_hash": part.column("text_hash").take(pa.array(row)),
                "begin": (begin - words.first[row]).astype(np.int32), "n_runs": count.astype(np.int32),
                "stretch": run_codes(code, first, first + count).view(np.int64),
                "runs": pa.ListArray.from_arrays(np.cumsum(np.append(0, listed)).astype(np.int32), spans(code, first, listed).view(np.int64))})

    found = stored(documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        extend, "doc_id long, text_hash long, begin int, n_runs int, stretch long, runs array<long>"), "stretches")
    # Equal stretches list the same runs, so any of them will do.
    distinct = found.groupBy("stretch").agg(F.count("*").alias("n"), F.any_value("runs").alias("runs"))
    runs = distinct.select("stretch", "n", F.posexplode("runs").alias("i", "run"))
    often = runs.groupBy("run").agg(F.sum("n").alias("n")).filter("n > 1").select("run")
    masks = (runs.filter("n = 1").join(often, "run").groupBy("stretch").agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("mask"))
             .union(found.groupBy("stretch").count().filter("count > 1").select("stretch", F.lit(-1).cast("long"))))
    return (found.join(masks, "stretch")
            .select("doc_id", "text_hash", "begin", F.expr("mask & (shiftleft(1L, n_runs) - 1)").alias("mask"))
            .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("begin", "mask")).alias("stretches")))


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by a run of ``length`` words that also begins anywhere else.

    Words are split at ASCII white space and compared as they are; all runs are
    judged on the given texts. Returns ``doc_id``, ``text`` (the words left,
    joined by single spaces; a null text becomes empty), ``n_words`` and
    ``n_removed``. A row given more than once is a repeat of itself. ``length``
    is 5 to 150.
    """
    if not 5 <= length <= 150:
        raise ValueError("length must be 5 to 150")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"), SPACE)
            change = np.zeros(len(words.code) + 1, np.int64)
            for row, stretches in enumerate(part.column("stretches")):
                if stretches.is_valid:
                    begin, mask = (stretches.values.field(f).to_numpy() for f in ("begin", "mask"))
                    at, i = np.nonzero(mask[:, None] >> np.arange(length - int(SEED_SHARE * length) + 1) & 1)
                    starts = np.unique(words.first[row] + begin[at] + i)
                    change[starts] += 1
                    change[starts + length] -= 1
            left = np.cumsum(change[:-1]) == 0
            raw = words.raw.tobytes()
            texts = []
            for a, b in zip(words.first, words.first[1:]):
                kept = left[a:b]
                texts.append(b" ".join([raw[x:y] for x, y in zip(words.start[a:b][kept].tolist(), words.end[a:b][kept].tolist())]))
            n = np.diff(words.first)
            removed = n - np.diff(np.append(0, np.cumsum(left))[words.first])
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                                              "n_words": n, "n_removed": removed})

    found = repeated_stretches(documents, length).withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash"})
    chosen = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash"))
    return chosen.join(found, same, "left").select("doc_id", "text", "stretches").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")
