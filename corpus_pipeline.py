"""From raw documents to token ids: filter, clean, deduplicate, decontaminate, encode.

Every stage takes the session, the documents that the stage before it kept, and
the folder of the other tables. ``run`` writes each stage's documents to the
shared folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import bpe, line_spread, ngram_join, phrase_index, toxicity
from kiln.llm.jobs import tokenizer
from kiln.llm.tables import stored
from kiln.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7, by a model trained on the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model).filter("score < 0.7").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that ten sources carry. Those that hold nothing else go."""
    cleaned = line_spread.remove_boilerplate(docs, min_sites=10)
    return cleaned.filter("n_removed = 0 or trim(text) <> ''").withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word runs, the one of smallest id.

    A row that is given more than once, with the same id and text, stays once.
    """
    groups = ngram_join.similar_documents(docs, n=5, percent=80)
    kept = docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word run of a benchmark item."""
    found = phrase_index.find_phrases(phrase_index.build_index(docs), read_table(spark, sf_dir, "benchmark"), length=10)
    return docs.join(found.filter("size(hits) > 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return bpe.encode(docs, tokenizer(spark)).select("doc_id", "lang", "source", "ids", "ids_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
