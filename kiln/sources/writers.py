"""Sinks: snapshots, CSV, JSON, JDBC and timestamped text reports.

Every writer runs on the executors; nothing is gathered on the driver.
Mutating jobs write the next snapshot of a table to a new path rather than
overwriting the path they read from.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.session import run_dir


def clustered(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows clustered by the values of ``by`` for a partitioned write.

    Runtime re-planning then splits a value of many rows over as many tasks as
    its size needs, and gives small values a task together.
    """
    return df.hint("rebalance", *by)


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                   mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet snapshot at a new path and return the path.

    With ``partition_by`` rows are first clustered by the partition values
    (see :func:`clustered`).
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = clustered(df, partition_by).write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Timestamps in CSV keep microseconds and the UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _csv_writer(df: DataFrame, mode: str):
    return (df.write.mode(mode).option("header", True).option("escape", '"')
            .option("encoding", "UTF-8").option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Headed UTF-8 CSV without a byte order mark; quotes are doubled and
    spaces around values are kept."""
    _csv_writer(df, mode).csv(path)
    return path


def write_csv_by(df: DataFrame, path: str, by: Sequence[str],
                 mode: str = "errorifexists") -> str:
    """One headed CSV folder per value of ``by`` (for example category and date).

    Spark creates no file for a value that has no rows, so empty input writes
    nothing but the commit marker.
    """
    _csv_writer(clustered(df, by), mode).partitionBy(*by).csv(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """JSON lines; NULL fields are written as ``null`` rather than dropped."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 1000, properties: dict[str, str] | None = None) -> None:
    """Create, overwrite or append to a database table with batched inserts."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def report_name(prefix: str, as_of: datetime) -> str:
    """``<prefix>_YYYYMMDD_HHMMSS`` - the file name of a timestamped report."""
    return f"{prefix}_{as_of.strftime('%Y%m%d_%H%M%S')}"


def _write_line(spark, path: str, text: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(f"{text}\n".encode())
    stream.close()


def write_report(df: DataFrame, line: Column, path: str, title: str, as_of: datetime,
                 order_by: Sequence[str | Column] = (), empty_message: str = "No rows.",
                 footer: Sequence[Column] = ()) -> str:
    """A text report: a title line with the time, one line per row, a footer.

    ``line`` formats one row (for example with ``format_string``). When
    ``df`` has no rows the body is ``empty_message``. ``footer`` holds
    aggregate columns (for example totals), each a line after the body. The rows are
    first written to the work folder, so they are computed once. Lines are
    globally ordered; the files of the written folder read in order of their
    names.
    """
    spark = df.sparkSession
    rows = spark.read.schema(df.schema).parquet(write_snapshot(df, run_dir(spark, "report_rows")))
    found = rows.agg(F.count(F.lit(1)), *footer).first()
    ordered = rows.orderBy(*order_by) if order_by else rows
    ordered.select(line.cast("string").alias("value")).write.mode("errorifexists").text(path)
    ending = [text for text in found[1:] if text is not None]
    _write_line(spark, f"{path}/head.txt", f"{title} ({as_of.strftime('%Y-%m-%d %H:%M:%S')})")
    if not found[0]:
        ending.insert(0, empty_message)
    if ending:
        _write_line(spark, f"{path}/tail.txt", "\n".join(ending))
    return path
