"""Corpus jobs: each reads its tables below a folder and returns the operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import (bpe, chat, hnsw, line_spread, metadata_shards, ngram_join, personal_data, phrase_index, phrases,
                      repeats, token_files, toxicity)
from kiln.session import run_dir
from kiln.sources import read_table


def tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The text of a tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word runs of benchmark items, and those items."""
    index = phrase_index.build_index(read_table(spark, base_dir, "documents"))
    found = phrase_index.find_phrases(index, read_table(spark, base_dir, "benchmark"), length=10)
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def speaker_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation written from each speaker's side."""
    return chat.rotate_perspectives(read_table(spark, base_dir, "conversations"))


def boilerplate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that ten sources or more carry."""
    return line_spread.remove_boilerplate(read_table(spark, base_dir, "documents"), min_sites=10).select(
        "doc_id", "text", "n_lines", "n_removed")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of each document, with hashes of its token ids and of their decoded text."""
    definition = tokenizer(spark)
    encoded = bpe.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), definition).drop("text")
    return bpe.decode(encoded, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word runs."""
    return ngram_join.similar_documents(read_table(spark, base_dir, "documents"), n=4, percent=85)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the documents, chosen by id, is held out of training."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, base_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(documents, toxicity.train(documents.join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes, each alike in source, language and length."""
    rows = metadata_shards.shard_by_metadata(read_table(spark, base_dir, "documents"), shards=40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without runs of 35 words that occur more than once."""
    left = repeats.remove_repeats(read_table(spark, base_dir, "documents"), length=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = read_table(spark, base_dir, "embeddings")
    return hnsw.nearest(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of personal data in each document, and where it stands."""
    documents = read_table(spark, base_dir, "documents")
    found = personal_data.find_personal_data(documents, personal_data.train(documents))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def written(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("regular", lambda s: s.kind == kind)).cast("long")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(written("regular"), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("regular", "added"))).alias("spans"))


def language_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose two or three words stand together most for their own frequency."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files, and return from these where each document lies and the checksum of its tokens."""
    folder = run_dir(spark, "token_files")
    definition = tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_tokens(read_table(spark, base_dir, "documents"), definition, folder, end_id=2)
    return token_files.read_tokens(spark, folder, with_ids=False)
