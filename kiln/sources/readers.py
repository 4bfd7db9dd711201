"""Scans: Parquet tables, headed CSV, text lines, JSON documents, JDBC, Avro."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Columns that record where a row is stored: file and row position in it.
STORAGE_ORDER = ("_file", "_row")


def read_table(spark: SparkSession, base_dir: str, name: str,
               storage_order: bool = False) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet``.

    With ``storage_order`` two columns give each row's stored position,
    ``_file`` (file path) and ``_row`` (row index in the file), so that jobs
    can say "the row stored last" deterministically. Spark's own partition
    order does not follow storage order, since splits are packed by size.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if storage_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    return df


def table_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter under which a stream finds ``<base_dir>/<name>.parquet``.

    A stream reads folders. A table stored as a folder of part files is read
    whole; one stored as a single file is picked out of its folder by name.
    """
    base = base_dir.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}.parquet")
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (f"{base}/{name}.parquet", None) if status.isDirectory() else (base, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Parquet scan; filters and projections are pushed into it by Catalyst."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_csv(spark: SparkSession, paths: str | Sequence[str],
             schema: StructType | str | None = None) -> DataFrame:
    """Headed UTF-8 CSV from a file, folder or glob.

    Without a schema every column is a string (type inference is never used).
    A doubled quote inside a quoted field is one quote, and a leading byte
    order mark is not part of the first column name.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("encoding", "UTF-8").option("mode", "PERMISSIVE")
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    first = df.columns[0] if df.columns else None
    if first and first.startswith("\ufeff"):
        df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    return df


def read_lines(spark: SparkSession, path: str | Sequence[str], lower: bool = False,
               strip: bool = True) -> DataFrame:
    """One row per line in column ``value``.

    With ``strip`` each line loses surrounding Unicode white space and blank
    lines are dropped; with ``lower`` it is also lower-cased. Logs are read
    with ``strip=False`` so their text stays as written.
    """
    df = spark.read.text(path if isinstance(path, str) else list(path))
    if strip:
        value = F.regexp_replace("value", r"(?U)^\s+|\s+$", "")
        if lower:
            value = F.lower(value)
        df = df.select(value.alias("value")).filter(F.col("value") != "")
    elif lower:
        df = df.select(F.lower("value").alias("value"))
    return df


def read_documents(spark: SparkSession, path: str,
                   schema: StructType | str | None = None) -> DataFrame:
    """A JSON array (or JSON lines) of nested documents whose fields differ.

    The schema is the union of all documents' fields; a field a document
    lacks reads as NULL.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              properties: dict[str, str] | None = None,
              partitioning: dict[str, object] | None = None) -> DataFrame:
    """Read a database table, or a ``SELECT`` query, over JDBC.

    ``partitioning`` takes ``column``, ``lower``, ``upper`` and ``num`` and
    turns the read into that many parallel range scans.
    """
    reader = spark.read.format("jdbc").option("url", url)
    text = table_or_query.strip()
    if text.lower().startswith("select"):
        reader = reader.option("query", text)
    else:
        reader = reader.option("dbtable", text)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partitioning:
        reader = (reader.option("partitionColumn", str(partitioning["column"]))
                  .option("lowerBound", str(partitioning["lower"]))
                  .option("upperBound", str(partitioning["upper"]))
                  .option("numPartitions", str(partitioning["num"])))
    return reader.load()


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro scan with the file's own schema (needs the spark-avro package)."""
    return spark.read.format("avro").load(path)


def from_rows(spark: SparkSession, rows: Iterable[Sequence[object]],
              schema: StructType | str) -> DataFrame:
    """A typed table from literal rows; map and array columns are allowed."""
    return spark.createDataFrame(list(rows), schema=schema)
