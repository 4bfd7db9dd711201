"""Toxicity, shards, vector search and dialogue rendering on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from kiln.llm import chat, hnsw, metadata_shards, toxicity
from kiln.llm.words import SPACE, split_words


def test_toxic_words_are_learned_and_seen_through_disguise(documents, spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(3, 9))) for _ in range(500)]
    rows = []
    for i in range(400):
        text = draw.choices(words, k=40)
        if i % 8 == 0:
            text[draw.randrange(40)] = draw.choice(["zonker", "wazzock"])  # made-up insults
        rows.append((" ".join(text), int(i % 8 == 0)))
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["a zonker", "you z.o.n.k.e.r!", "w a z z o c k", "zonnker", " ".join(words[:50]), None, "", "!?"]
    got = [r.score for r in toxicity.score(documents(texts), model).orderBy("doc_id").collect()]
    assert min(got[:4]) >= 0.7 > 0.5 > max(got[4:])


def test_letters_of_several_bytes_are_put_together():
    # Made-up insults, spelled with spaces.
    words = split_words(pa.array(["a z ö n k é r!", "д у р к а", "no run", "é"]), SPACE)
    assert list(toxicity._spelled(words)) == [(0, "azönké"), (1, "дурка")]


def test_table_of_sequences_equals_the_kernel():
    marks = ["zonker", "wazzock", "hello"]
    model = toxicity.Model(marks, np.array([1.0, -0.5, 0.25]), 0.1)
    words = ["zonker", "zxonker", "help", "ok", "unrelated"]
    assert np.allclose(toxicity.similarities(words, marks) @ model.weights + model.bias, model.margins(words), atol=1e-4)
    assert model.margins(["\x00" * 5]).tolist() == [model.bias]


def test_labels_without_toxic_words_score_zero(documents, spark):
    model = toxicity.train(spark.createDataFrame([("a b c", 0)], "text string, toxic int"))
    assert model is None
    assert [r.score for r in toxicity.score(documents(["x", None]), model).collect()] == [0.0, 0.0]


def test_shards_have_equal_bytes_and_gapless_slots(documents):
    draw = random.Random(3)
    texts = [None, ""] + ["x" * draw.randint(0, 300) + str(i // 2) for i in range(3000)]
    rows = metadata_shards.shard_by_metadata(documents(texts, [draw.choice("aaab") for _ in texts]), 7).collect()
    size, slots = [0] * 7, [[] for _ in range(7)]
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and max(size) < 1.03 * min(size)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert metadata_shards.shard_by_metadata(documents(texts).limit(0), 7).count() == 0


def test_nearest_vectors_reach_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.standard_normal((1500, 16))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in hnsw.nearest(table, table.filter("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hit = 0
    for q in range(0, 1500, 50):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        hit += len(set(np.lexsort((np.arange(1500), -cosine))[:5]) & set(got[q]))
    assert hit >= 0.95 * 150 and set(got) == set(range(0, 1500, 50))
    assert got[150] == [100, 101, 102, 103, 104]


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    rows = hnsw.nearest(table, table.filter("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id) for r in sorted(rows, key=lambda r: r.rank)] == [(1, 2), (2, 1)]
    assert hnsw.nearest(table.limit(0), table.limit(0)).count() == 0


def test_each_speaker_becomes_the_assistant(spark):
    # A made-up dialogue; one turn is given twice, one has no text.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 1, "Ann", "Hi"), (1, 2, "Bo", None), (1, 300, "Ann", "Bye"), (2, 0, "system", "x")]
    got = {(r.speaker, r.part): r for r in chat.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {("Ann", 0), ("Ann", 1), ("Bo", 0), ("Bo", 1)}
    ann, bo = got["Ann", 0], got["Bo", 0]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                        "<|im_start|>user name=Bo\n<|im_end|>\n")
    assert [ann.text[m.start:m.end] for m in ann.mask] == ["Hi<|im_end|>"]
    assert [bo.text[m.start:m.end] for m in bo.mask] == ["<|im_end|>"] and got["Bo", 1].mask == []
