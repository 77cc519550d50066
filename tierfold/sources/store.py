"""A Parquet table store with atomic multi-table commits.

Parquet cannot delete rows, and a pass must append summaries and delete their inputs atomically.
Every write therefore goes to a new folder, and a versioned JSON manifest in ``_commits`` then lists
each table's folders along with the job's progress. Readers see the previous snapshot until the
manifest is published, and a failed job restarts from that snapshot. Only one writer is supported at a time.

The store stays compact under a long-running service: empty writes are discarded, small appends are
compacted as they accumulate, and the job deletes its own obsolete folders and commit files.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tierfold.frames import with_columns, empty_frame, rebind_to_session
from tierfold.session import create_scan_session
from tierfold.sources.feeds import OPEN_FILES
from tierfold.sources.files import Folder

DEFAULT_PARTITION = "all"

# A running job deletes the folders and commits that it wrote and has since replaced. It retains
# this many recent versions so that in-flight reads can finish.
RETAINED_VERSIONS = 10

# Compact this many folders of one generation into one folder of the next. Large folders are skipped.
COMPACTION_FOLDER_COUNT = 8
LARGE_FOLDER_BYTES = 2**30

Manifest = dict[str, Any]
CompactionFn = Callable[[DataFrame], DataFrame]


class _StagedWrite(NamedTuple):
    folders: list[str]
    rows: DataFrame
    partition_by: Sequence[str]


class TableStore:
    """The latest committed snapshot of the tables under ``location``.

    A table consists of named partitions (*parts*), each of which can be overwritten independently.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self.version = self._latest_version()
        self._state: Manifest = {"tables": {}, "progress": {}, "generations": {}}
        if self.version:
            self._state |= json.loads(self.folder.read_text(_commit_path(self.version)))
        self._own_names: set[str] = set()
        self._own_outdated: deque[set[str]] = deque()

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata committed by the writing job."""
        return dict(self._state["progress"])

    def declare(self, **schemas: StructType) -> TableStore:
        """Register table schemas so that the tables read as empty before their first write."""
        for table, schema in schemas.items():
            self._state["tables"].setdefault(table, _empty_table_manifest(schema))
        return self

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a committed table, optionally restricted to the given partitions."""
        return self._read_parts(self.spark, table, parts)

    def scan(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, but with input splits small enough for a task to sort."""
        return rebind_to_session(
            self.spark, self._read_parts(self._scanner, table, parts)
        )

    def parts(self, table: str) -> list[str]:
        """Return the names of a table's non-empty partitions."""
        return [
            part for part, folders in self._entry(table)["parts"].items() if folders
        ]

    def begin(self) -> Transaction:
        """Begin a transaction on the current snapshot."""
        return Transaction(self, copy.deepcopy(self._state))

    def consolidate(self, tables: Sequence[str]) -> None:
        """Compact the partitions of ``tables`` that span multiple folders, leaving their rows unchanged."""
        transaction = self.begin()
        for table in tables:
            for part, folders in self._entry(table)["parts"].items():
                if len(folders) > 1:
                    transaction.replace(
                        table, self.read(table, [part]).hint("rebalance"), part
                    )
        transaction.commit()

    @cached_property
    def _scanner(self) -> SparkSession:
        return create_scan_session(self.spark)

    @cached_property
    def _divider(self) -> SparkSession:
        """A session whose tasks write two files concurrently, avoiding a sort by output partition."""
        session = create_scan_session(self.spark)
        # Spark falls back to sorting as soon as the writer limit is reached, so it must exceed two.
        session.conf.set(OPEN_FILES, 3)
        return session

    def _read_parts(
        self, spark: SparkSession, table: str, parts: Sequence[str] | None
    ) -> DataFrame:
        entry = self._entry(table)
        selected_parts = entry["parts"] if parts is None else parts
        return self._read_folders(
            spark,
            entry,
            [path for part in selected_parts for path in entry["parts"].get(part, [])],
        )

    def _read_folders(
        self, spark: SparkSession, entry: Manifest, paths: Sequence[str]
    ) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if not paths:
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(
            *map(self.folder.path, paths), recursiveFileLookup=True
        )

    def _entry(self, table: str) -> Manifest:
        if table not in self._state["tables"]:
            raise ValueError(
                f"the store at {self.folder.location} has no table {table}"
            )
        return self._state["tables"][table]

    def _publish(self, state: Manifest, version: int, written_paths: set[str]) -> None:
        if self._latest_version() >= version:
            raise FileExistsError(
                f"another job has written to the store at {self.folder.location}"
            )
        live_paths = {
            path
            for table in state["tables"].values()
            for folders in table["parts"].values()
            for path in folders
        }
        state["generations"] = {
            path: generation
            for path, generation in state["generations"].items()
            if path in live_paths
        }
        temp_path = f"_commits/draft-{uuid.uuid4().hex}"
        self.folder.write_text(temp_path, json.dumps(state))
        self.folder.move(temp_path, _commit_path(version))
        self._state, self.version = state, version
        self._free_own(
            written_paths | {_commit_path(version)},
            live_paths | {_commit_path(version)},
        )

    def _free_own(self, written_paths: set[str], live_paths: set[str]) -> None:
        self._own_names |= written_paths
        self._own_outdated.append(self._own_names - live_paths)
        self._own_names &= live_paths
        if len(self._own_outdated) == RETAINED_VERSIONS:
            for path in self._own_outdated.popleft():
                self.folder.remove(path)

    def _latest_version(self) -> int:
        names = self.folder.names("_commits") if self.folder.exists("_commits") else []
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )


class Transaction:
    """A set of writes that become visible atomically on ``commit``."""

    def __init__(self, store: TableStore, state: Manifest) -> None:
        self._store = store
        self._state = state
        self._version = store.version + 1
        self._unwritten: dict[str, _StagedWrite] = {}
        self._appended: dict[tuple[str, str], CompactionFn | None] = {}
        self._written: set[str] = set()

    def append(
        self,
        table: str,
        df: DataFrame,
        part: str = DEFAULT_PARTITION,
        partition_by: Sequence[str] = (),
        fold: CompactionFn | None = None,
    ) -> Transaction:
        """Append ``df`` to a table. The ``partition_by`` columns become folders and are dropped from the schema.

        ``fold`` reduces the rows of small appends during compaction, for example by dropping superseded records.
        """
        self._appended[table, part] = fold
        self._stage(table, part, df, partition_by, None if partition_by else 0)
        return self

    def replace(
        self, table: str, df: DataFrame, part: str = DEFAULT_PARTITION
    ) -> Transaction:
        """Overwrite one partition of a table with ``df``."""
        if table in self._state["tables"]:
            self._state["tables"][table]["parts"][part] = []
        return self.append(table, df, part)

    def divide(
        self, table: str, df: DataFrame, part: str, matched_part: str, condition: str
    ) -> Transaction:
        """Overwrite ``part`` of an existing table, appending rows that match ``condition`` to ``matched_part`` instead.

        Runs the pending writes immediately. Both partitions share one write, so ``df`` is computed only once.
        """
        root = self._store.folder
        parts = self._state["tables"][table]["parts"]
        parts[part] = []
        flagged = rebind_to_session(
            self._store._divider, with_columns(df, aside=condition)
        )
        self.append(table, flagged, part, partition_by=["aside"]).write()
        if parts[part] and root.exists(source_path := f"{parts[part][0]}/aside=true"):
            target_path = parts[part][0].replace(
                f"{table}/{part}/", f"{table}/{matched_part}/", 1
            )
            root.make(f"{table}/{matched_part}")
            root.move(source_path, target_path)
            parts.setdefault(matched_part, []).append(target_path)
            self._written.add(target_path)
            self._appended.setdefault((table, matched_part), None)
            if root.size(target_path) < LARGE_FOLDER_BYTES:
                self._state["generations"][target_path] = 0
        return self

    def record(self, **progress: Any) -> Transaction:
        """Update the job's progress metadata. Values must be JSON-serialisable."""
        self._state["progress"].update(progress)
        return self

    def write(self) -> Transaction:
        """Run the pending writes concurrently. They are not visible to readers until ``commit``."""
        spark = self._store.spark
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(self._write), path)
                for path in self._unwritten
            ]
        for future in futures:
            future.result()
        self._unwritten.clear()
        return self

    def commit(self, **progress: Any) -> None:
        """Finish all writes, then publish them and ``progress`` atomically."""
        self.record(**progress).write()
        while any(
            [
                self._merge_small_folders(*table_and_part, fold)
                for table_and_part, fold in self._appended.items()
            ]
        ):
            self.write()
        self._store._publish(self._state, self._version, self._written)

    def _stage(
        self,
        table: str,
        part: str,
        df: DataFrame,
        partition_by: Sequence[str],
        generation: int | None,
    ) -> None:
        schema = StructType(
            [field for field in df.schema if field.name not in partition_by]
        )
        folders = (
            self._state["tables"]
            .setdefault(table, _empty_table_manifest(schema))["parts"]
            .setdefault(part, [])
        )
        path = f"{table}/{part}/{self._version:010d}-{uuid.uuid4().hex[:8]}"
        folders.append(path)
        self._unwritten[path] = _StagedWrite(folders, df, partition_by)
        if generation is not None:
            self._state["generations"][path] = generation

    def _write(self, path: str) -> None:
        (folders, df, partition_by), observation = self._unwritten[path], Observation()
        root = self._store.folder
        df.observe(observation, count("*").alias("rows")).write.partitionBy(
            *partition_by
        ).parquet(root.path(path))
        if not observation.get["rows"]:
            root.remove(path)
            folders.remove(path)
            return
        self._written.add(path)
        if root.size(path) >= LARGE_FOLDER_BYTES:
            self._state["generations"].pop(path, None)

    def _merge_small_folders(
        self, table: str, part: str, fold: CompactionFn | None
    ) -> bool:
        """Stage a compaction if a generation is full. Compacting by generation keeps write amplification logarithmic."""
        entry = self._state["tables"][table]
        paths_by_generation = defaultdict(list)
        for path in entry["parts"][part]:
            paths_by_generation[self._state["generations"].get(path)].append(path)
        for generation, paths in paths_by_generation.items():
            if generation is not None and len(paths) >= COMPACTION_FOLDER_COUNT:
                df = self._store._read_folders(self._store.spark, entry, paths)
                entry["parts"][part] = [
                    path for path in entry["parts"][part] if path not in paths
                ]
                self._stage(
                    table,
                    part,
                    fold(df) if fold else df.hint("rebalance"),
                    (),
                    generation + 1,
                )
                return True
        return False


def _empty_table_manifest(schema: StructType) -> Manifest:
    return {"schema": schema.jsonValue(), "parts": {}}


def _commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"
