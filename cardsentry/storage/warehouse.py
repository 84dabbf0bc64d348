"""A warehouse of immutable Parquet folders, tracked by versioned manifests.

A nightly load changes seven tables, and readers must see those changes atomically. A job therefore
writes new folders and then publishes a single new manifest. Readers use the latest manifest, so
partial writes from a failed job are never visible.

    <root>/versions/00000042.json
    <root>/tables/<table>/<write>/[part_day=2024-02-26/]*.parquet
    <root>/tables/<feed>/<write>/part_table=<its staging or quarantine>/[part_day=...]/*.parquet
"""

from __future__ import annotations

import json
import os.path
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from enum import Enum
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from cardsentry.schemas import WAREHOUSE_TABLES, Table
from cardsentry.storage import paths

DAY_PARTITION_COLUMN = "part_day"
TABLE_PARTITION_COLUMN = "part_table"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job published first. The update is not visible and should be retried."""


class Origin(str, Enum):
    """How a folder was ingested: by a load, or as history that was copied or attached in place."""

    LOADED = "loaded"
    IMPORTED = "imported"
    ATTACHED = "attached"


class Part(NamedTuple):
    """One data folder of a table, with its partition day, if any."""

    path: str
    day: date | None = None
    origin: Origin = Origin.LOADED

    @property
    def is_history(self) -> bool:
        return self.origin is not Origin.LOADED

    def is_loaded_on(self, days: Collection[date | None]) -> bool:
        return not self.is_history and self.day in days

    def is_loaded_after(self, day: date) -> bool:
        return not self.is_history and self.day is not None and self.day > day


def get_partition_days(parts: Iterable[Part]) -> list[date]:
    """Return the distinct partition days of the given parts, in ascending order."""
    return sorted({part.day for part in parts if part.day})


def read_parts(spark: SparkSession, table: Table, parts: Collection[Part]) -> DataFrame:
    """Read the given parts using the table's declared schema."""
    if not parts:
        null_exprs = (
            f"cast(null as {dtype}) as {name}" for name, dtype in table.columns.items()
        )
        return spark.sql(f"select {', '.join(null_exprs)} where false")
    parts_by_layout = defaultdict(list)
    for part in parts:
        parts_by_layout[_layout_key(part)].append(part)
    return reduce(
        DataFrame.union,
        (_scan(spark, table, group) for group in parts_by_layout.values()),
    )


def _layout_key(part: Part) -> Hashable:
    """Return a key grouping parts that can share a scan. Each attached part has its own layout."""
    if part.origin is Origin.ATTACHED:
        return part.path
    return part.origin, part.day is None, f"/{TABLE_PARTITION_COLUMN}=" in part.path


def _scan(spark: SparkSession, table: Table, parts: Sequence[Part]) -> DataFrame:
    """Scan the parts, taking the day of loaded rows from their path to enable partition pruning."""
    patterns = [paths.escape_glob(part.path) for part in parts]
    if parts[0].is_history or not parts[0].day or table.day_column not in table.columns:
        return spark.read.schema(table.ddl).parquet(*patterns).select(*table.columns)
    base_path = os.path.commonprefix([part.path for part in parts]).rpartition("/")[0]
    # The partitions span several write folders, which Spark would treat as different tables.
    reader = spark.read.options(basePath=base_path, ignoreInvalidPartitionPaths=True)
    df = reader.schema(f"{table.ddl}, {DAY_PARTITION_COLUMN} date").parquet(*patterns)
    return df.selectExpr(
        *(
            f"{DAY_PARTITION_COLUMN} as {name}" if name == table.day_column else name
            for name in table.columns
        )
    )


@dataclass
class Snapshot:
    """A consistent view of all tables, with completed nightly loads and job progress markers."""

    spark: SparkSession
    root: str
    version: int = 0
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    parts: dict[str, list[Part]] = field(default_factory=dict)
    nights: set[date] = field(default_factory=set)
    marks: dict[str, Any] = field(default_factory=dict)

    def parts_of(self, table: Table) -> list[Part]:
        """Return the table's parts, or an empty list if the table does not exist."""
        return self.parts.get(table.name, [])

    def days(self, table: Table) -> list[date]:
        """Return the table's sorted partition days, excluding history."""
        return get_partition_days(
            part for part in self.parts_of(table) if not part.is_history
        )

    def read(self, table: Table, through: date = date.max) -> DataFrame:
        """Read the table, excluding loaded partitions dated after ``through``."""
        parts = [
            part for part in self.parts_of(table) if not part.is_loaded_after(through)
        ]
        if table.snapshots:
            return self.read_days(table, get_partition_days(parts)[-1:])
        return read_parts(self.spark, table, parts)

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the loaded partitions for the given days without scanning any other folder."""
        parts = [part for part in self.parts_of(table) if part.is_loaded_on(days)]
        return read_parts(self.spark, table, parts)

    def read_history(self, table: Table, days: Collection[date | None]) -> DataFrame:
        """Read the table's history for the given days. ``None`` selects parts without a day."""
        parts = [
            part
            for part in self.parts_of(table)
            if part.is_history and part.day in days
        ]
        return read_parts(self.spark, table, parts)

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        tables_by_name = {table.name: table for table in WAREHOUSE_TABLES}
        for name, columns in self.columns.items():
            self.read(
                tables_by_name.get(name, Table(name, columns))
            ).createOrReplaceTempView(name)


@dataclass
class Update(Snapshot):
    """A transaction on a snapshot. It reads its own writes; others see them once it is published.

    Its methods may be called from multiple threads.
    """

    def __post_init__(self) -> None:
        self._published = {part for parts in self.parts.values() for part in parts}
        self._lock = threading.Lock()

    def declare(self, table: Table) -> None:
        """Create the table or add columns to it. Any other schema change raises ``ValueError``."""
        existing_columns = self.columns.get(table.name, {})
        if not existing_columns.items() <= table.columns.items():
            raise ValueError(
                f"{table.name} is stored as {existing_columns}, not as {table.columns}"
            )
        self.columns[table.name] = dict(table.columns)

    def frozen(self) -> Snapshot:
        """Return a snapshot of the current tables, isolated from later changes to this update."""
        with self._lock:
            return Snapshot(
                self.spark, self.root, self.version, {**self.columns}, {**self.parts}
            )

    def write(self, table: Table, df: DataFrame) -> list[Part]:
        """Write rows to new folders and return the parts to register with ``add``."""
        return self._write(
            table, df, col(table.day_column) if table.day_column else None
        )

    def add(self, table: Table, parts: Iterable[Part]) -> None:
        """Register existing folders as parts of the table."""
        with self._lock:
            self.declare(table)
            self.parts[table.name] = [*self.parts_of(table), *parts]

    def discard(
        self, table: Table, days: Collection[date | None] | None = None
    ) -> None:
        """Drop the given days' loaded partitions, or all parts. Files remain for old snapshots."""
        with self._lock:
            self.parts[table.name] = [
                part
                for part in self.parts_of(table)
                if days is not None and not part.is_loaded_on(days)
            ]

    def discard_history(
        self, table: Table, days: Collection[date | None] | None = None
    ) -> None:
        """Drop the table's history for the given days, or all of it."""
        with self._lock:
            self.parts[table.name] = [
                part
                for part in self.parts_of(table)
                if not part.is_history or (days is not None and part.day not in days)
            ]

    def append(self, table: Table, df: DataFrame) -> list[Part]:
        """Append rows to the table and return the new parts."""
        parts = self.write(table, df)
        self.add(table, parts)
        return parts

    def replace(
        self, table: Table, df: DataFrame, days: Collection[date | None] | None = None
    ) -> None:
        """Overwrite the given days, or the whole table. ``df`` may derive from the old rows."""
        self.discard(table, days)
        self.append(table, df)

    def append_history(
        self, table: Table, df: DataFrame, day: Column | None = None
    ) -> None:
        """Append rows to the table's history, partitioned by ``day`` if given."""
        parts = self._write(table, df, day)
        self.add(table, [part._replace(origin=Origin.IMPORTED) for part in parts])

    def write_routed(
        self, name: str, df: DataFrame, routes: Mapping[Table, Column]
    ) -> dict[Table, list[Part]]:
        """Route each row to the first table whose condition it matches, in a single write.

        The tables must share a day column. Returns their new parts, to register with ``add``.
        """
        columns = {
            column: dtype for table in routes for column, dtype in table.columns.items()
        }
        (day_column,) = {table.day_column for table in routes}
        target = coalesce(
            *(when(condition, table.name) for table, condition in routes.items())
        )
        df = df.withColumn(TABLE_PARTITION_COLUMN, target)
        partition_cols = [TABLE_PARTITION_COLUMN]
        if day_column:
            df = df.withColumn(DAY_PARTITION_COLUMN, col(day_column))
            partition_cols = [*partition_cols, DAY_PARTITION_COLUMN]
        folder = self._save(Table(name, columns), df, partition_cols)
        return {
            table: self._parts_in(f"{folder}/{TABLE_PARTITION_COLUMN}={table.name}")
            for table in routes
        }

    def publish(self, through: date = date.max) -> None:
        """Commit atomically. Newly loaded partitions dated after ``through`` stay unpublished."""
        visible_parts = {
            name: [
                p
                for p in parts
                if p in self._published or not p.is_loaded_after(through)
            ]
            for name, parts in self.parts.items()
        }
        # Store internal paths relative to the root so that the warehouse can be relocated.
        relative_parts = {
            name: [
                part._replace(path=part.path.removeprefix(self.root + "/"))
                for part in parts
            ]
            for name, parts in visible_parts.items()
        }
        manifest = {
            "columns": self.columns,
            "parts": relative_parts,
            "nights": sorted(self.nights),
            "marks": self.marks,
        }
        path = _version_path(self.root, self.version + 1)
        try:
            paths.create_text_atomically(
                self.spark, path, json.dumps(manifest, default=date.isoformat)
            )
        except FileExistsError as exc:
            raise ConcurrentUpdateError(f"{path} was published by another job") from exc
        self.version += 1
        self._published = {part for parts in visible_parts.values() for part in parts}

    def _write(self, table: Table, df: DataFrame, day: Column | None) -> list[Part]:
        if day is None:
            return self._parts_in(self._save(table, df, []))
        return self._parts_in(
            self._save(
                table, df.withColumn(DAY_PARTITION_COLUMN, day), [DAY_PARTITION_COLUMN]
            )
        )

    def _save(self, table: Table, df: DataFrame, partition_cols: list[str]) -> str:
        cast_exprs = [
            f"cast({name} as {dtype}) as {name}"
            for name, dtype in table.columns.items()
        ]
        folder = f"{self.root}/tables/{table.name}/{uuid.uuid4().hex}"
        df.selectExpr(*cast_exprs, *partition_cols).write.parquet(
            folder, partitionBy=partition_cols
        )
        return folder

    def _parts_in(self, folder: str) -> list[Part]:
        names = paths.list_child_names(self.spark, folder)
        prefix = f"{DAY_PARTITION_COLUMN}="
        if any(not name.startswith(prefix) for name in names):
            return [Part(folder)]
        return [
            Part(f"{folder}/{name}", _parse_partition_day(name.removeprefix(prefix)))
            for name in names
        ]


class Warehouse:
    """A warehouse on storage shared by the whole cluster. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = paths.qualify_path(spark, root)
        self._last_seen = 0

    def set_up(self, tables: Iterable[Table] = WAREHOUSE_TABLES) -> None:
        """Create any missing tables, leaving existing data unchanged."""
        update = self.update()
        initial_table_count = len(update.columns)
        for table in tables:
            update.declare(table)
        if len(update.columns) > initial_table_count:
            update.publish()

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot, which is unaffected by later commits."""
        return Snapshot(self.spark, self.root, **self._stored(self._latest_version()))

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest version. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(table)

    def update(self) -> Update:
        """Start an update from the latest published version."""
        return Update(self.spark, self.root, **self._stored(self._latest_version()))

    @contextmanager
    def publishing(self) -> Iterator[Update]:
        """Yield an update and publish it on exit, unless the block raises."""
        update = self.update()
        yield update
        update.publish()

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List folders that no retained version references, for manual cleanup.

        The result includes folders that a running job has written but not yet published.
        """
        latest_version = self._latest_version()
        tables_root = f"{self.root}/tables"
        retained_versions = range(latest_version, 0, -1)[: max(keep_versions, 1)]
        referenced_writes = {
            tuple(part.path.removeprefix(f"{tables_root}/").split("/")[:2])
            for version in retained_versions
            for parts in self._stored(version)["parts"].values()
            for part in parts
        }
        return [
            f"{tables_root}/{name}/{write_id}"
            for name in paths.list_child_names(self.spark, tables_root)
            for write_id in paths.list_child_names(self.spark, f"{tables_root}/{name}")
            if (name, write_id) not in referenced_writes
        ]

    def _latest_version(self) -> int:
        """List versions once, then probe for newer ones, as a stream adds one per micro-batch."""
        version = self._last_seen
        if not version:
            names = paths.list_child_names(self.spark, f"{self.root}/versions")
            version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while version and paths.exists(
            self.spark, _version_path(self.root, version + 1)
        ):
            version += 1
        self._last_seen = version
        return version

    def _stored(self, version: int) -> dict[str, Any]:
        if not version:
            return {}
        manifest = json.loads(
            paths.read_text(self.spark, _version_path(self.root, version))
        )
        parts = {
            name: [self._part(*entry) for entry in entries]
            for name, entries in manifest["parts"].items()
        }
        load_dates = set(map(date.fromisoformat, manifest["nights"]))
        return manifest | {"version": version, "parts": parts, "nights": load_dates}

    def _part(self, path: str, day: str | None, origin: str) -> Part:
        full_path = f"{self.root}/{path}" if path.startswith("tables/") else path
        return Part(full_path, _parse_partition_day(day), Origin(origin))


def _version_path(root: str, version: int) -> str:
    return f"{root}/versions/{version:08}.json"


def _parse_partition_day(value: str | None) -> date | None:
    return None if value in (None, NULL_PARTITION_VALUE) else date.fromisoformat(value)
