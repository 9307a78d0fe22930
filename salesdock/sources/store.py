"""A versioned table store on Parquet files with all-or-nothing publishing.

Every load writes its tables into a new run folder. Nothing is visible to readers
until the run publishes: one small manifest file, committed by a single Spark job,
names the new folder and row count of each table. Readers take, per table, the
latest published entry. A run that fails or stops before publishing leaves the last
good tables readable, and a rerun writes a fresh folder, so it never appends twice.

Layout under the store root::

    runs/<run id>/<TableName>/part-*.parquet
    _published/part-*.parquet      (manifest: PublishID, RunID, TableName, Path, RowCount)
    _forks/part-*.parquet          (roots of the stores that share its tables)
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("PublishID", T.StringType(), False),
        T.StructField("RunID", T.StringType(), False),
        T.StructField("TableName", T.StringType(), False),
        T.StructField("Path", T.StringType(), False),
        T.StructField("RowCount", T.LongType(), False),
        T.StructField("Schema", T.StringType(), False),
    ]
)


FORK_SCHEMA = "Root string"

# A table version appended to an earlier one lists its folders on separate lines.
PATH_SEPARATOR = "\n"


class MissingTableError(LookupError):
    """A table the job needs has never been published."""


@dataclass(frozen=True)
class PublishedTable:
    name: str
    path: str
    rows: int
    run_id: str
    schema: str


def read_folders(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table version: one folder, or several (an appended version) unioned by name.

    The recorded schema is given to the reader, so an empty table (no data files)
    reads as an empty DataFrame of the right shape.
    """
    folders = path.split(PATH_SEPARATOR)
    struct = T.StructType.fromJson(json.loads(schema))
    frames = [spark.read.schema(struct).parquet(f) for f in folders]
    table = frames[0]
    for more in frames[1:]:
        table = table.unionByName(more)
    return table


def _new_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, PublishedTable] | None = None
        # Folders written through this object.
        self.made: list[str] = []

    @property
    def manifest_path(self) -> str:
        return self.root + "/_published"

    @property
    def forks_path(self) -> str:
        return self.root + "/_forks"

    def new_run(self, kind: str = "") -> Run:
        return Run(self, kind + _new_id())

    def current(self) -> dict[str, PublishedTable]:
        """The latest published version of every table."""
        if self._current is None:
            try:
                manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
                self._current = {}
                return self._current
            latest = manifest.groupBy("TableName").agg(
                F.max_by(F.struct("Path", "RowCount", "RunID", "Schema"), "PublishID").alias("v")
            )
            self._current = {
                r.TableName: PublishedTable(r.TableName, r.v.Path, r.v.RowCount, r.v.RunID, r.v.Schema)
                for r in latest.collect()
            }
        return self._current

    def has(self, name: str) -> bool:
        return name in self.current()

    def missing(self, names: tuple[str, ...] | list[str]) -> list[str]:
        current = self.current()
        return [n for n in names if n not in current]

    def read(self, name: str) -> DataFrame:
        entry = self.current().get(name)
        if entry is None:
            raise MissingTableError(f"table {name} has not been published in {self.root}")
        return read_folders(self.spark, entry.path, entry.schema)

    def table(self, name: str) -> DataFrame:
        """The latest published version of table `name`."""
        return self.read(name)

    def rows(self, name: str) -> int:
        entry = self.current().get(name)
        if entry is None:
            raise MissingTableError(f"table {name} has not been published in {self.root}")
        return entry.rows

    def fork(self, root: str) -> TableStore:
        """A new store at `root` whose current tables are this store's current tables.

        Table versions are immutable folders, so the fork only writes a manifest; what
        is later published in either store is invisible to the other.
        """
        other = TableStore(self.spark, root)
        # Listed before its tables are chosen, so that none of them is removed meanwhile.
        self.spark.createDataFrame([(other.root,)], FORK_SCHEMA).coalesce(1).write.mode("append").parquet(self.forks_path)
        entries = [(t.name, t.path, t.rows, t.schema) for t in self.current().values()]
        other._publish(f"fork-{_new_id()}", entries)
        return other

    def forks(self) -> list[TableStore]:
        """The stores that were forked from this one."""
        try:
            listed = self.spark.read.schema(FORK_SCHEMA).parquet(self.forks_path).collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return []
        return [TableStore(self.spark, r.Root) for r in listed]

    def needed_folders(self) -> set[str] | None:
        """The folders of all tables published here or in a fork; None while a fork has not been published yet."""
        needed = {folder for t in self.current().values() for folder in t.path.split(PATH_SEPARATOR)}
        for fork in self.forks():
            more = fork.needed_folders() if fork.current() else None
            if more is None:
                return None
            needed |= more
        return needed

    def unused_folders(self) -> list[str]:
        """The folders written through this object that no published table needs."""
        needed = self.needed_folders()
        return [] if needed is None else [folder for folder in self.made if folder not in needed]

    def _publish(self, run_id: str, entries: list[tuple[str, str, int, str]]) -> None:
        if not entries:
            return
        publish_id = _new_id()
        rows = [(publish_id, run_id, name, path, int(count), schema) for name, path, count, schema in entries]
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("append").parquet(self.manifest_path)
        self._current = None


class Run:
    """Tables written by one load, invisible to readers until published together."""

    def __init__(self, store: TableStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.path = f"{store.root}/runs/{run_id}"
        self.written: dict[str, tuple[str, int, str]] = {}

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
        range_by: list[str] | None = None,
    ) -> int:
        """Write `df` as table `name` of this run and return its row count.

        The count is observed during the write, with no extra pass over the data.
        `range_by` clusters rows by those columns before writing, so that each file
        covers a narrow key range; `sort_within` orders rows inside each file.
        """
        path = f"{self.path}/{name}"
        self.store.made.append(path)
        if range_by:
            df = df.repartitionByRange(*range_by)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = counted.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = int(obs.get["rows"])
        self.written[name] = (path, rows, df.schema.json())
        return rows

    def write_all(self, tables: dict[str, DataFrame | Callable[[], DataFrame]], workers: int = 8) -> dict[str, int]:
        """Write several independent tables at once, as concurrent Spark jobs.

        Each table alone may leave most cores idle; submitted together, the
        scheduler runs their tasks side by side. A value may be a DataFrame or a
        function building one (so that building, too, runs concurrently). Returns
        row counts; a failure is raised once all writes have ended.
        """

        def build_and_write(name: str, table: DataFrame | Callable[[], DataFrame]) -> int:
            return self.write(name, table() if callable(table) else table)

        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
            futures = {name: pool.submit(build_and_write, name, t) for name, t in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def append(self, name: str, df: DataFrame, **layout) -> int:
        """Write `df` as new rows of the current version of table `name`.

        The new version is the current folders plus one new folder; nothing already
        written is copied or changed. Returns the row count of the new version.
        """
        current = self.store.current().get(name)
        if current is None:
            return self.write(name, df, **layout)
        added = self.write(name, df, **layout)
        path, _, schema = self.written[name]
        self.written[name] = (current.path + PATH_SEPARATOR + path, current.rows + added, schema)
        return current.rows + added

    def appended(self, name: str) -> DataFrame:
        """Only the rows this run added to table `name` (its last folder)."""
        path, _, schema = self.written[name]
        return read_folders(self.store.spark, path.split(PATH_SEPARATOR)[-1], schema)

    def table(self, name: str) -> DataFrame:
        """A table written by this run (published or not)."""
        if name not in self.written:
            raise MissingTableError(f"table {name} was not written by run {self.run_id}")
        path, _, schema = self.written[name]
        return read_folders(self.store.spark, path, schema)

    def rows(self, name: str) -> int:
        return self.written[name][1]

    def upcoming(self) -> Upcoming:
        """All tables as they will be once this run is published."""
        return Upcoming(self)

    def publish(self, names: list[str] | tuple[str, ...] | None = None) -> dict[str, int]:
        """Make the written tables (or the named ones) the current version, all at once."""
        chosen = list(self.written) if names is None else list(names)
        entries = [(n, *self.written[n]) for n in chosen]
        self.store._publish(self.run_id, entries)
        return {n: self.written[n][1] for n in chosen}


class Upcoming:
    """The tables that a run has written, and the published version of all others."""

    def __init__(self, run: Run):
        self.run = run

    def table(self, name: str) -> DataFrame:
        return self.run.table(name) if name in self.run.written else self.run.store.table(name)

    def rows(self, name: str) -> int:
        return self.run.rows(name) if name in self.run.written else self.run.store.rows(name)
