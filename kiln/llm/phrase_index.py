"""A positional inverted index over documents, and phrase searches in it.

The index is written as one row per shard of documents. A shard lists, for
every word, all places where it occurs, counted through the shard's texts.
A search takes the rarest word of a phrase first, moves its places back by the
word's offset in the phrase, and keeps those starts that the lists of the other
words confirm. Benchmark phrases found in training texts mark contamination.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import stored
from kiln.llm.words import NOT_ALPHANUMERIC, run_codes, slices, split_words

# Phrases sent to the tasks at once; more are searched in further passes.
BLOCK_PHRASES = 200_000
# Text bytes of a shard, and shards of a file. A file's shards are in memory together when it is read.
SHARD_BYTES, FILE_SHARDS = 1 << 20, 16

INDEX = "doc_ids array<long>, first array<int>, terms array<long>, begins array<int>, places array<int>, shard string"


def build_index(documents: DataFrame) -> DataFrame:
    """Index the words of ``text`` (runs of a-z, 0-9 and non-ASCII, A-Z lower-cased) by ``doc_id``.

    Text ``i`` of a shard has the places ``first[i]`` to ``first[i+1]``. Word
    ``terms[k]`` occurs at ``places[begins[k]:begins[k+1]]``, in order.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=SHARD_BYTES):
            words = split_words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
            code = words.code.view(np.int64)
            places = np.argsort(code, kind="stable")
            terms, begins = np.unique(code[places], return_index=True)
            lists = [part.column("doc_id").to_pylist(), words.first, terms, np.append(begins, len(places)), places]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(v)], pa.array(v, kind)) for v, kind in
                 zip(lists, [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()])],
                ["doc_ids", "first", "terms", "begins", "places"]).append_column("shard", pa.array([uuid.uuid4().hex]))

    return stored(documents.select("doc_id", "text").mapInArrow(index, INDEX), "phrase_index", FILE_SHARDS)


def phrases(items: DataFrame, length: int) -> DataFrame:
    """All runs of ``length`` words of the items' texts, or an item's only run if it has fewer.

    Returns each run once: ``phrase`` (a hash), ``words`` (word hashes in
    order) and the ``item_ids`` it belongs to.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
            count = np.diff(words.first)
            runs = [(part.column("item_id")[i], a, min(a + length, words.first[i + 1])) for i in np.flatnonzero(count)
                    for a in range(words.first[i], words.first[i] + max(1, count[i] - length + 1))]
            starts, ends = np.array([r[1:] for r in runs], np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({
                "item_id": pa.array([r[0].as_py() for r in runs], pa.string()),
                "phrase": run_codes(words.code, starts, ends).view(np.int64),
                "words": pa.array([words.code[a:b].view(np.int64) for a, b in zip(starts, ends)], pa.list_(pa.int64()))})

    runs = items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item_id string, phrase long, words array<long>")
    return runs.groupBy("phrase").agg(F.first("words").alias("words"), F.collect_set("item_id").alias("item_ids"))


def term_counts(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often each of the sorted word hashes ``wanted`` occurs in the whole index."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for terms, begins in zip(batch.column("terms"), batch.column("begins")):
                terms = terms.values.to_numpy()
                at = np.searchsorted(wanted, terms)
                known = np.append(wanted, 0)[at] == terms
                total[at[known]] += np.diff(begins.values.to_numpy())[known]
        yield pa.RecordBatch.from_pydict({"at": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(len(wanted), np.int64)
    for row in index.select("terms", "begins").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        if row.at < len(wanted):
            counts[row.at] = row.n
    return counts


def find_phrases(index: DataFrame, items: DataFrame, length: int = 10, slop: int = 0) -> DataFrame:
    """Search runs of ``length`` words of ``items`` (``item_id``, ``text``) in an index.

    With ``slop`` 0 a match is the exact phrase. Otherwise each word may lie up
    to ``slop`` places from where the phrase has it, beside the rarest word.
    Returns one row per indexed document: ``doc_id``, ``n_words``, ``hits``
    (sorted places of its words that lie in a match, from 0) and ``item_ids``
    (sorted texts). Repeated rows and rows without an id have rows of their own. Documents without words, or without matches, have empty
    lists. An item without words matches nothing.
    """
    runs = stored(phrases(items, length), "phrases")
    blocks = max(1, -(-runs.count() // BLOCK_PHRASES))
    found = None
    for block in range(blocks):
        some = runs.filter(F.pmod("phrase", F.lit(blocks)) == block).collect()
        part = _search(index, [np.array(r.words) for r in some], [r.item_ids for r in some], slop)
        found = part if found is None else found.union(part)
    if blocks > 1:
        found = found.groupBy("shard", "shard_row", "doc_id", "n_words").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    return found.drop("shard", "shard_row")


def _search(index: DataFrame, runs: list[np.ndarray], item_ids: list[list[str]], slop: int) -> DataFrame:
    """Matches of one block of phrases, for every document of the index."""
    size = np.array([len(r) for r in runs], np.int64)
    width = int(size.max(initial=1))
    grid = np.zeros((len(runs), width), np.int64)
    for row, run in zip(grid, runs):
        row[:len(run)] = run
    used = np.arange(width) < size[:, None]
    wanted = np.unique(grid[used])
    counts = term_counts(index, wanted)
    often = np.where(used, np.append(counts, 0)[np.searchsorted(wanted, grid)], np.iinfo(np.int64).max)
    # Offsets of each phrase's words from its rarest word in the corpus to its most frequent one.
    order = np.argsort(often, axis=1, kind="stable")
    held = index.sparkSession.sparkContext.broadcast((grid, size, order, item_ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_ids = batch.column("doc_ids")[row].values
                shard = [batch.column(c)[row].values.to_numpy() for c in ("first", "terms", "begins", "places")]
                yield _search_shard(doc_ids, *shard, *held.value, slop).append_column(
                    "shard", pa.repeat(batch.column("shard")[row], len(doc_ids))).append_column("shard_row", pa.array(np.arange(len(doc_ids))))

    return index.mapInArrow(
        search, "doc_id long, n_words long, hits array<int>, item_ids array<string>, shard string, shard_row long")


def _search_shard(doc_ids, first, terms, begins, places, grid, size, order, item_ids, slop) -> pa.RecordBatch:
    """Intersect the shard's place lists for all phrases, from each phrase's rarest word on."""
    first = first.astype(np.int64)
    at = np.searchsorted(terms, grid)
    here = np.append(terms, 0)[at] == grid
    possible = np.flatnonzero((here | (np.arange(grid.shape[1]) >= size[:, None])).all(1))
    rarest = order[possible, 0]
    lists = at[possible, rarest]
    count = begins[lists + 1] - begins[lists]
    phrase, offset = np.repeat(possible, count), np.repeat(rarest, count)
    into = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begins[lists], count)
    start = places[into].astype(np.int64) - offset
    # The lists' inverse, the word at each place, tells in one step whether a list holds a place.
    term_at = np.empty(len(places), np.int64)
    term_at[places] = np.repeat(np.arange(len(terms)), np.diff(begins))
    doc = np.searchsorted(first, start + offset, "right") - 1
    keep = (start >= first[doc] - slop) & (start + size[phrase] <= first[doc + 1] + slop)
    for step in range(1, grid.shape[1]):
        phrase, start, doc = phrase[keep], start[keep], doc[keep]
        offset = order[phrase, step]
        keep = offset >= size[phrase]
        for shift in range(-slop, slop + 1):
            place = start + offset + shift
            inside = (place >= first[doc]) & (place < first[doc + 1])
            keep |= inside & (term_at[np.where(inside, place, 0)] == at[phrase, offset])
    phrase, start, doc = phrase[keep], start[keep], doc[keep]

    change = np.zeros(len(places) + 1, np.int64)
    np.add.at(change, np.maximum(start, first[doc]), 1)
    np.add.at(change, np.minimum(start + size[phrase], first[doc + 1]), -1)
    hit = np.flatnonzero(np.cumsum(change)[:-1])
    bounds = np.searchsorted(hit, first)
    hit_doc = np.repeat(np.arange(len(doc_ids)), np.diff(bounds))
    items: dict[int, set[str]] = {}
    for d, p in np.unique(np.stack([doc, phrase], 1), axis=0).tolist():
        items.setdefault(d, set()).update(item_ids[p])
    return pa.RecordBatch.from_pydict({
        "doc_id": doc_ids, "n_words": np.diff(first),
        "hits": pa.ListArray.from_arrays(bounds.astype(np.int32), (hit - first[hit_doc]).astype(np.int32)),
        "item_ids": pa.array([sorted(items.get(d, ())) for d in range(len(doc_ids))], pa.list_(pa.string()))})
