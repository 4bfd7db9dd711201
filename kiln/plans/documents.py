"""Document-collection jobs over ``documents``: find, update and delete.

A mutation returns the next snapshot of the collection and writes it to a
new path; the stored snapshot it read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.relational import find_documents
from kiln.operators.tables import delete_where, update_where
from kiln.session import run_dir
from kiln.sources import read_table, write_json, write_snapshot

DOCUMENT_COLUMNS = ["doc_id", "lang", "source", "n_chars"]

DOCUMENT_FIND_SQL = """
SELECT doc_id, lang, source, n_chars FROM documents WHERE lang = 'en' AND n_chars > 4000
"""

DOCUMENT_UPDATE_SQL = """
SELECT doc_id, lang, CASE WHEN source = 'src0' THEN 'reviewed' ELSE source END AS source, n_chars,
       CASE WHEN source = 'src0' THEN TRUE END AS flagged
FROM documents
"""

DOCUMENT_DELETE_SQL = """
SELECT doc_id, lang, source, n_chars FROM documents WHERE NOT COALESCE(n_chars < 50, FALSE)
"""


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select(*DOCUMENT_COLUMNS)


def document_find(spark: SparkSession, base_dir: str, lang: str = "en",
                  min_chars: int = 4000) -> DataFrame:
    """Documents in language ``lang`` longer than ``min_chars`` characters."""
    docs = _documents(spark, base_dir)
    return find_documents(docs, (F.col("lang") == lang) & (F.col("n_chars") > min_chars))


def document_update(spark: SparkSession, base_dir: str, source: str = "src0",
                    new_source: str = "reviewed") -> DataFrame:
    """Re-label documents of one source and flag them; writes the next snapshot."""
    docs = _documents(spark, base_dir)
    updated = update_where(docs, F.col("source") == source, {"source": F.lit(new_source)},
                           flag="flagged")
    path = write_snapshot(updated, f"{run_dir(spark, 'document_update')}/documents")
    return spark.read.parquet(path).select(*DOCUMENT_COLUMNS, "flagged")


def document_delete(spark: SparkSession, base_dir: str, min_chars: int = 50) -> DataFrame:
    """Delete documents shorter than ``min_chars``; writes the rest and the count."""
    docs = _documents(spark, base_dir)
    kept, deleted = delete_where(docs, F.col("n_chars") < min_chars)
    out = run_dir(spark, "document_delete")
    path = write_snapshot(kept, f"{out}/documents")
    write_json(deleted, f"{out}/deleted_count")
    return spark.read.parquet(path).select(*DOCUMENT_COLUMNS)
