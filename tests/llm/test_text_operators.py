"""Corpus operators against plain versions of the same rule, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kiln.llm import bpe, jobs, line_spread, ngram_join, personal_data, phrase_index, repeats

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def corpus(seed: int, n: int = 60) -> list[str | None]:
    """Random texts with copies, near copies, shared passages, and empty, null and long ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=60)
    texts: list[str | None] = [None, "", " \n ", "one", "One two", "é" * 30_000, "a " * 3_000]
    while len(texts) < n:
        own = draw.choices(words, k=draw.randint(5, 150))
        kind = draw.random()
        if kind < 0.3:
            own[draw.randint(0, len(own)):0] = passage[draw.randint(0, 15):]
        elif kind < 0.6 and len(texts) > 10:
            own = (draw.choice(texts[7:]) or "x").split()
            own[draw.randrange(len(own))] = draw.choice(words)
        texts.append(draw.choice([" ", "  ", "\n"]).join(own))
    return texts + texts[-5:]


def runs(words: list[str], n: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_documents_equal_all_pairs(documents, n, percent):
    texts = corpus(n)
    sets = [runs(re.findall(r"[^ \t-\r]+", (t or "").translate(LOWER)), n) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(documents(texts), n, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_hot_ngrams_are_dealt_to_several_groups_without_losing_links(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", 3)
    texts = [" ".join(f"w{i}" for i in range(40)) + f" end{k}" for k in range(30)] + ["w1 w2 w3 w4 other words here"]
    got = ngram_join.similar_documents(documents(texts), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i < 30 else 30 for i in range(31)}


@pytest.mark.parametrize("length", [10, 35])
def test_removed_passages_equal_a_count_of_all_runs(documents, length):
    texts = corpus(7)
    split = [re.findall(r"[^ \t-\r]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(texts), length).collect()}
    for i, words in enumerate(split):
        gone = {k for a in range(len(words) - length + 1) if count[tuple(words[a:a + length])] > 1 for k in range(a, a + length)}
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))


def test_repeats_are_removed_where_ids_are_missing(documents):
    table = documents([" ".join(f"w{i}" for i in range(20))] * 2 + ["own words"]).withColumn("doc_id", F.lit(None).cast("long"))
    got = sorted((r.text, r.n_removed) for r in repeats.remove_repeats(table, length=10).collect())
    assert got == [("", 20), ("", 20), ("own words", 0)]


def test_a_row_given_twice_is_a_near_duplicate(spark, documents):
    texts = ["a b c d e f g", "a b c d e f g", "h i j k l m n"]
    table = documents(texts)
    got = corpus_pipeline.drop_near_duplicates(spark, table.union(table), "").collect()
    assert sorted(r.doc_id for r in got) == [0, 2]


def test_phrases_are_found_exactly_and_nearby(spark, documents):
    texts = ["x a b c d y", "a b z c d", "d c b a", None, "", "A! b, c; d"]
    items = spark.createDataFrame([(1, "a b c d"), (2, "y"), (3, None), (4, "--")], "item_id long, text string")
    index = phrase_index.build_index(documents(texts))
    exact = {r.doc_id: (r.hits, r.item_ids) for r in phrase_index.find_phrases(index, items, length=4).collect()}
    assert exact == {0: ([1, 2, 3, 4, 5], ["1", "2"]), 1: ([], []), 2: ([], []), 3: ([], []), 4: ([], []), 5: ([0, 1, 2, 3], ["1"])}
    near = {r.doc_id: r.item_ids for r in phrase_index.find_phrases(index, items, length=4, slop=1).collect()}
    assert near[1] == ["1"] and near[2] == []


def test_phrases_searched_in_blocks_give_the_same(spark, documents, monkeypatch):
    texts = corpus(3)
    items = spark.createDataFrame([(i, texts[-i - 1]) for i in range(4)], "item_id long, text string")
    index = phrase_index.build_index(documents(texts))

    def found():
        return sorted(map(tuple, phrase_index.find_phrases(index, items, length=6).collect()))
    whole = found()
    monkeypatch.setattr(phrase_index, "BLOCK_PHRASES", 50)
    assert found() == whole


def test_token_ids_and_decoded_text_equal_the_library(documents, tokenizer_file):
    draw = random.Random(5)
    letters = "aAbB'.,;<|> éÉßİſŒ漢123\t\n 😀tsmdlrve"
    texts = [None, "", "Hello WORLD's don't", "aaaaaaa abababab", "a<|endoftext|>b <|startoftext|>", "x" * 3000,
             *("".join(draw.choices(letters, k=draw.randint(1, 80))) for _ in range(300))]
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(texts), definition), definition).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_lines_of_many_sites_stay_once(documents):
    texts = [f"own {i}\n shared line \nrare" if i < 3 else f"own {i}\nshared line" for i in range(6)] + [None, "", "copy\ncopied"] + ["copy\ncopied"] * 5
    sites = [f"s{i}" for i in range(6)] + [None, "s1"] + [f"s{i}" for i in range(6)]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_spread.remove_boilerplate(documents(texts, sites), min_sites=4).collect()}
    assert got[0] == ("own 0\n shared line \nrare", 0)
    assert got[1] == ("own 1\nrare", 1) and got[5] == ("own 5", 1)
    # Every site of a text that is copied counts for its lines.
    assert [got[i] for i in (6, 7, 8, 13)] == [(None, 0), ("", 0), ("copy\ncopied", 0), ("", 2)]


def test_all_sites_of_a_line_count_whatever_texts_carry_it(documents):
    # Four texts on two sites each, which all share the site of smallest name.
    texts = [f"own {i // 2}\nshared" for i in range(8)]
    sites = ["a" if i % 2 else f"s{i}" for i in range(8)]
    got = {m: sum(r.n_removed for r in line_spread.remove_boilerplate(documents(texts, sites), min_sites=m).collect()) for m in (5, 6)}
    assert got == {5: 7, 6: 0}


def test_index_files_hold_few_shards(documents, monkeypatch):
    monkeypatch.setattr(phrase_index, "SHARD_BYTES", 50)
    monkeypatch.setattr(phrase_index, "FILE_SHARDS", 3)
    index = phrase_index.build_index(documents([f"text number {i} of those that make a shard each" for i in range(40)]))
    files = Counter(r[0] for r in index.select(F.input_file_name()).collect())
    assert sum(files.values()) == 40 and max(files.values()) == 3


def test_regular_personal_data_equals_plain_patterns():
    draw = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    network = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(draw.choices("ab1.@-+ 25", k=30))
        got = personal_data.regular_spans(text)
        assert [(a, b) for a, k, b in got if k == 0] == [m.span() for m in email.finditer(text)]
        assert [(a, b) for a, k, b in got if k == 1] == [
            m.span() for m in network.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    # Made-up numbers: the usual test card, and one digit off.
    assert personal_data.regular_spans("4111 1111 1111 1111, 4111 1111 1111 1112, +1 (204) 555-0100") == [(0, 2, 19), (42, 3, 59)]


def test_personal_data_is_counted_by_kind(spark, documents, tmp_path):
    # Made-up addresses and numbers.
    parts = ["ann@mail.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (204) 555-0100", "é", "and", "12"]
    draw = random.Random(8)
    texts = [None, "", parts[0], ", ".join(parts[3::-1])] + [", ".join(draw.choices(parts, k=9)) for _ in range(60)]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    kinds = dict(zip(("email", "ip", "card", "phone"), parts))
    for row in jobs.personal_data_spans(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        found = sorted((m.start(), k, m.end()) for k, part in enumerate(kinds.values()) for m in re.finditer(re.escape(part), text))
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(k == f[1] for f in found) for k in range(4)]
        written = ",".join(f"{list(kinds)[k]}:{a}:{b}" for a, k, b in found)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()


def test_tagger_learns_regular_spans(documents):
    draw = random.Random(4)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    texts = [None, "", "no signs"] + [
        f"{'word ' * draw.randint(1, 9)}{draw.choice([f'ab{digits(2)}@mail.example.com', f'+1 (204) 555-{digits(4)}', f'4.0 of {digits(3)}'])} and more"
        for _ in range(400)]
    tagger = personal_data.train(documents(texts))
    rows = [(set(personal_data.regular_spans(t)), set(spans)) for t, spans in zip(texts[3:], personal_data.tagged_spans(texts[3:], tagger))]
    assert sum(want == got for want, got in rows) > 0.9 * len(rows)
    found = personal_data.find_personal_data(documents(texts[:3]), tagger).collect()
    assert all(r.regular == [] and r.added == [] for r in found)


def test_tagger_adds_irregular_spans(documents):
    # Made-up addresses and numbers: regular ones to learn from, and others in forms that no pattern finds.
    draw = random.Random(6)
    letters = lambda n, of="abcdefghiklmnoprstu": "".join(draw.choices(of, k=n))
    words = lambda: " ".join(letters(draw.randint(2, 8)) for _ in range(draw.randint(3, 40)))
    digits = lambda n: letters(n, "0123456789")
    texts = [f"{words()} {draw.choice([f'{letters(5)}@{letters(4)}.example.com', f'+1 ({digits(3)}) 555-{digits(4)}', digits(2)])} {words()}"
             for _ in range(1500)]
    tagger = personal_data.train(documents(texts))
    spans = [f"{letters(5)} at {letters(4)} dot example dot com" if i % 2 else f"{digits(3)}-555-{digits(4)}" for i in range(100)]
    held_out = [f"{words()} {s} {words()}" for s in spans]
    got = {r.doc_id: [(held_out[r.doc_id][s.start:s.end], s.kind) for s in r.added]
           for r in personal_data.find_personal_data(documents(held_out), tagger).collect()}
    for odd, kind in ((1, 0), (0, 3)):
        assert sum(got[i] == [(spans[i], kind)] for i in range(odd, 100, 2)) >= 30
    plain = personal_data.find_personal_data(documents([words() for _ in range(100)]), tagger).collect()
    assert sum(len(r.added) for r in plain) <= 2


def test_copies_do_not_fill_the_training_sample(documents, monkeypatch):
    seen = []
    monkeypatch.setattr(personal_data.Tagger, "fit", lambda self, windows, tags, **_: seen.extend(map(bytes, windows)))
    # Made-up addresses: one text in many copies, and others.
    personal_data.train(documents(["a@b.example.com"] * 300 + [f"ab{i}@b.example.com" for i in range(60)]), max_windows=280)
    # A window may be taken once for each of the four sorts.
    assert len(set(seen)) > 60 and max(Counter(seen).values()) <= 4


def test_empty_tables(documents, tokenizer_file):
    none = documents(["x"]).limit(0)
    with open(tokenizer_file, encoding="utf-8") as file:
        assert bpe.encode(none, file.read()).count() == 0
    assert ngram_join.similar_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert line_spread.remove_boilerplate(none).count() == 0
    assert phrase_index.find_phrases(phrase_index.build_index(none), none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert personal_data.train(none) is None


def test_repeated_rows_and_missing_ids_are_linked_once(documents, monkeypatch):
    text = " ".join(f"w{i}" for i in range(60))
    rows = documents([text, text + " end", "other words that stand alone here"])
    rows = rows.withColumn("doc_id", F.when(F.col("doc_id") != 1, F.col("doc_id"))).withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(50))))
    verified, seen = ngram_join._verified, []

    def counting(pairs, sets, percent):
        seen.append((pairs.count(), sets.count()))
        return verified(pairs, sets, percent)

    monkeypatch.setattr(ngram_join, "_verified", counting)
    found = ngram_join.similar_documents(rows).groupBy("doc_id", "component_id").count().collect()
    assert sorted(map(tuple, found), key=str) == [(0, 0, 50), (2, 2, 50), (None, 0, 50)]
    assert seen == [(1, 2), (0, 0)]


def test_phrases_in_blocks_keep_repeated_rows_and_missing_ids(documents, monkeypatch):
    rows = documents(["a b c", "x y", "q"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, 1))
    rows = rows.union(rows).coalesce(1)
    items = documents(["b c", "x", "y"]).select(F.col("doc_id").cast("string").alias("item_id"), "text")
    monkeypatch.setattr(phrase_index, "BLOCK_PHRASES", 1)
    found = phrase_index.find_phrases(phrase_index.build_index(rows), items, length=2).select("doc_id", "hits", "item_ids").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, [1, 2], ["0"]), (1, [0, 1], ["1", "2"]), (1, [], [])] * 2, key=str)
