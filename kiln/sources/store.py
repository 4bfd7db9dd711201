"""Tables that last between runs.

A run writes its new files beside the old ones and then commits: one small
version file names the run and every table's files, so all tables change in one
step, and a run that fails before it leaves the last state as it was. A table
grows by further files or is replaced by a new snapshot.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kiln.sources.writers import write_snapshot

VERSIONS = "_versions"


class LastingTables:
    """The tables below one folder, as the latest committed run left them.

    ``run`` is that run's id (None before the first) and ``facts`` are the plain
    values it recorded. Only one run at a time may work on a folder; of two
    that start from the same version, the later one fails when it commits.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = self._path(self.folder, VERSIONS)
        names = [s.getPath().getName() for s in self._files.listStatus(found)] if self._files.exists(found) else []
        last = max((n for n in names if n.endswith(".json")), default=None)
        self.version, self.run, self.tables, self.facts = 0, None, {}, {}
        if last:
            stream = self._files.open(self._path(self.folder, VERSIONS, last))
            state = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
            self.version, self.run, self.tables, self.facts = int(last[:-5]), state["run"], state["tables"], state["facts"]

    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join(parts))

    def new_files(self, table: str) -> str:
        """A path for files that no run has written yet."""
        return f"{self.folder}/{table}/{uuid.uuid4().hex}"

    def read(self, table: str) -> DataFrame | None:
        """The table's rows, or None if no run has written it."""
        paths = self.tables.get(table)
        return self.spark.read.schema(paths["schema"]).parquet(*paths["files"]) if paths and paths["files"] else None

    def commit(self, run: str, replaced: Mapping[str, str | list[str]] | None = None,
               appended: Mapping[str, str | list[str]] | None = None, facts: Mapping[str, object] | None = None) -> None:
        """Make written files current: ``replaced`` and ``appended`` map a table to its new Parquet files or folders."""
        tables = dict(self.tables)
        for changed, kept in ((replaced or {}, False), (appended or {}, True)):
            for table, files in changed.items():
                files = [files] if isinstance(files, str) else list(files)
                known = tables.get(table)
                schema = known["schema"] if known and known["files"] and (kept or not files) else (
                    _ddl(self.spark.read.parquet(files[0])) if files else None)
                tables[table] = {"files": [*(known["files"] if known and kept else []), *files], "schema": schema}
        state = {"run": run, "tables": tables, "facts": dict(self.facts if facts is None else facts)}
        target = self._path(self.folder, VERSIONS, f"{self.version + 1:012d}.json")
        draft = self._path(self.folder, VERSIONS, f"{uuid.uuid4().hex}.draft")
        stream = self._files.create(draft)
        stream.write(json.dumps(state).encode())
        stream.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another run has changed {self.folder} since version {self.version}")
        self.version, self.run, self.tables, self.facts = self.version + 1, run, tables, state["facts"]


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)


def run_days(df: DataFrame, day: str) -> Sequence:
    """The distinct dates of a column, in order: one for each run."""
    return sorted(r[0] for r in df.select(day).filter(f"{day} is not null").distinct().collect())


def write_by_date(store: LastingTables, table: str, rows: DataFrame) -> list[str]:
    """Write rows with a ``day`` column; one folder for each date, and none without rows."""
    path = write_snapshot(rows, store.new_files(table), ["day"])
    return [f"{path}/day={day}" for day in run_days(rows.sparkSession.read.schema(rows.schema).parquet(path), "day")]


def folder_day(folder: str) -> date:
    """The date whose rows :func:`write_by_date` put into ``folder``."""
    return date.fromisoformat(folder.rsplit("=", 1)[1])
