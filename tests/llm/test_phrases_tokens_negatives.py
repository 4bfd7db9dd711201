"""Phrase mining, token files and hard negatives against plain versions of the same work."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm import hard_negatives, phrases, token_files
from kiln.session import run_dir


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_phrase_index_finds_all_phrases():
    rng = np.random.default_rng(1)
    words = np.append(0, rng.integers(0, 4, 400)).astype(np.int32)
    words = np.append(words, 0).astype(np.int32)
    for depth in (2, 3, 5):
        index = phrases.PhraseIndex(words, depth)
        found, ended = index.single_words(), []
        for size in range(1, depth + 1):
            plain, last = Counter(), Counter()
            for i in range(len(words) - size + 1):
                run = tuple(words[i:i + size].tolist())
                if 0 not in run:
                    plain[run] += 1
                    last[run] += words[i + size] == 0
            assert {tuple(w): n for *w, n in zip(*found.words, found.count)} == plain
            if size < depth:
                left = size % 2 == 1
                found, ended = index.extend(found, left)
                assert left or {tuple(w): n for *w, n in zip(*ended.words, ended.count)} == +last


def test_collocations_equal_reference_sql(spark, documents, monkeypatch):
    # Made-up texts of few words, so that phrases repeat across pieces, rows and shards.
    rng = random.Random(3)
    texts = [None, "", " \t", "!?", "new york", "A" * 5000]
    texts += ["".join(rng.choice(["new ", "York ", "new york ", "in\t", "the ", "é ", "a. ", "b\n", "c\x00 ", "Straße, "])
                      for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += texts[10:13] * 5
    monkeypatch.setattr(phrases, "SHARD_WORDS", 300)
    rows = documents(texts).coalesce(2)
    with duckdb.connect() as db:
        db.register("documents", rows.toPandas())
        expected = db.sql(phrases.COLLOCATIONS_SQL).fetchall()
    found = phrases.collocations(rows)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert len(expected) > 20 and sorted(map(tuple, found.collect())) == sorted(expected)
    assert not phrases.collocations(rows.filter("false")).count()


def test_scores_past_64_bits(spark, monkeypatch):
    counts = [("x", "", None, 10**13), ("x", "a", None, 4 * 10**12), ("x", "b", None, 3 * 10**12), ("x", "a b", None, 2 * 10**12 + 1)]
    monkeypatch.setattr(phrases, "count_phrases", lambda documents: spark.createDataFrame(counts, phrases.COUNTS))
    a = 2 * 10**12 + 1
    assert phrases.collocations(None).first().score == 10**6 * a * a // (12 * 10**24)


def test_pieces_encode_like_whole_texts(definition):
    library, encoder = Tokenizer.from_str(definition), token_files.PieceEncoder(definition)
    rng = random.Random(5)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", " ", " ", "　", "。", "д", "'s", "1", "!", "<|endoftext|>",
             "\x00", "\x85", "\x1f", "'", "<|end", ".", "\r\n", "÷", "😀", "—", " t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    ids, ends = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_encoding_takes_little_memory(definition):
    rng = random.Random(6)
    # Made-up texts of 4 MB in all.
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=700)) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": texts})
    encoder = token_files.PieceEncoder(definition)
    list(token_files.encode_batches(iter([batch]), encoder, "<u2", 2))
    tracemalloc.start()
    try:
        sizes = [len(part) for part in token_files.encode_batches(iter([batch]), encoder, "<u2", 2)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sizes) == 1000 and peak < 35e6


def test_numbers_survive_packing():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    at = np.array([0, 1, 2, 4, 5, 6, 7, 8, 13])
    control, data, length = token_files.pack(numbers, at, 16)
    assert len(control) == 4 and length.tolist() == [1, 1, 2, 2, 3, 3, 4, 4, 1] and len(data) == 21
    assert token_files.unpack(control, data, at).tolist() == numbers.tolist()


@pytest.mark.parametrize("file_tokens", [10, 8_000_000])
def test_token_files_hold_every_document(spark, documents, definition, monkeypatch, file_tokens):
    monkeypatch.setattr(token_files, "FILE_TOKENS", file_tokens)
    monkeypatch.setattr(token_files, "AT_ONCE", 8)
    texts = ["one two three", None, "", "x" * 3000, "one two three", "<|endoftext|> a\n\nb", "é" * 40]
    rows = documents(texts).withColumn("doc_id", F.when(F.col("doc_id") != 2, 10 - F.col("doc_id")))
    rows = rows.union(rows.filter("doc_id = 10"))
    folder = run_dir(spark, "tokens")
    token_files.write_tokens(rows, definition, folder, end_id=2)
    library, start, expected = Tokenizer.from_str(definition), 0, []
    for row in sorted(rows.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    found = token_files.read_tokens(spark, folder)
    assert [tuple(r) for r in found.orderBy("start").collect()] == expected
    assert token_files.read_tokens(spark, folder, with_ids=False).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_token_files_of_an_empty_table(spark, documents, definition):
    folder = run_dir(spark, "tokens")
    token_files.write_tokens(documents(["a"]).filter("false"), definition, folder, end_id=2)
    assert not token_files.read_tokens(spark, folder).count()


def test_packed_products_are_exact():
    rng = np.random.default_rng(0)
    for top in (1, 3, 200, 10**6, 10**9):
        a, b = rng.integers(-top, top, (7, 5)), rng.integers(-2 * top, top // 2 + 1, (11, 5))
        assert (hard_negatives.inner_products(a, b) == a @ b.T).all()


def test_hard_negatives_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "STEP", 7)
    rng = np.random.default_rng(2)
    # Coarse vectors, so that many scores tie; forty rows share one vector.
    vectors = (rng.integers(-1, 5, (300, 4)) / 4).tolist()
    vectors[100:140] = [vectors[100]] * 40
    rows = [(i, v, int(rng.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    odd = [(400, None, 1, "x"), (410, [1.0, None, 1.0, 1.0], 1, "x"), (420, [float("nan")] * 4, 1, "x"), (430, [1.0] * 4, None, "x"),
           (440, [float("inf")] * 4, 1, "x"), (450, [1.0, 1.0], 0, "x"), (None, [1.0] * 4, 1, "x"), (460, [], 1, "x"), rows[0], rows[1]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, rank string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    whole, labels = np.floor(256 * np.array(vectors)).astype(np.int64), [r[2] for r in rows]
    expected = []
    for a in range(0, 300, 10):
        score = whole @ whole[a]
        order = sorted((i for i in range(300) if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            below = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            expected += [(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(below)]
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)
    assert not hard_negatives.hard_negatives(table.filter("false"), F.col("vec_id") % 10 == 0).count()
