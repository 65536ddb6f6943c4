"""A versioned store of Parquet tables with atomic multi-table commits.

Overwriting five tables in sequence exposes a partially loaded mart to readers, and leaves it
that way if the job fails. Instead, every write goes to a new folder, and a small JSON manifest
per version lists each table's folders::

    <root>/data/fact_sales/<id>/part-*.parquet
    <root>/versions/0000000007.json

Readers use the latest manifest, so changes become visible only when it is created. Nothing is
overwritten or deleted, so a failed job can safely be rerun.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.concurrency import run_concurrently
from tallystar.storage.files import SharedPath
from tallystar.storage.scratch import create_scratch_folder

# Number of similarly sized folders that triggers compaction into a single folder.
FOLDERS_PER_TIER = 16

_PERIOD_COLUMN = "stored_period"
_COMPACTED_SUFFIX = "-compacted"


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store after this draft was created."""


@dataclass
class Snapshot:
    """A store's tables at one version, with job progress metadata in ``notes``."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, periods: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given ``periods`` of a table partitioned by period."""
        if name not in self:
            raise KeyError(f"{self.root} holds no table called {name}")
        folders = self.tables[name]["folders"]
        if periods is not None:
            folders = [folder for folder in folders if _parse_period(folder) in periods]
        return self._read_folders(
            StructType.fromJson(self.tables[name]["schema"]), folders
        )

    def _read_folders(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{f}" for f in folders)
        )


class Draft(Snapshot):
    """An uncommitted store version. It reads its own writes; others see them after the commit."""

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table called ``name``."""
        self._assign(name, schema, [])

    def replace(
        self,
        name: str,
        df: DataFrame,
        period: Column | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite a table with ``df``, partitioned by ``period`` if given.

        Each partition's files are sorted by ``order`` to enable data skipping on those columns.
        """
        self._assign(name, df.schema, self._write(name, df, period, order))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.replace, *table) for table in tables.items())
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        period: Column | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Append ``df`` to a table, creating the table if it does not exist."""
        folders = self._folders(name, df) + self._write(name, df, period, order)
        self._assign(name, df.schema, folders)

    def compact(self, name: str) -> None:
        """Merge a table's folders using tiered compaction within each partition.

        Folder count and write amplification both grow logarithmically with the number of appends.
        """
        schema = StructType.fromJson(self.tables[name]["schema"])
        tiers, folders = defaultdict(list), []
        for folder in self.tables[name]["folders"]:
            write_id, separator, period = folder.removeprefix(
                f"data/{name}/"
            ).partition("/")
            tiers[write_id.count(_COMPACTED_SUFFIX), separator + period].append(folder)
        for (tier, period), tier_folders in tiers.items():
            if len(tier_folders) >= FOLDERS_PER_TIER:
                target = f"data/{name}/{uuid.uuid4().hex}{_COMPACTED_SUFFIX * (tier + 1)}{period}"
                self._read_folders(schema, tier_folders).write.parquet(
                    f"{self.root}/{target}"
                )
                tier_folders = [target]
            folders += tier_folders
        self._assign(name, schema, folders)

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several independent tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.append, *table) for table in tables.items())
        )

    def replace_periods(
        self,
        name: str,
        df: DataFrame,
        period: Column,
        periods: Collection[str],
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions in ``periods`` with ``df``, leaving the others unchanged."""
        retained_folders = [
            f for f in self._folders(name, df) if _parse_period(f) not in periods
        ]
        new_folders = self._write(name, df, period, order)
        if unexpected_periods := set(map(_parse_period, new_folders)).difference(
            periods
        ):
            raise ValueError(
                f"rows for {name} lie in other periods too: {sorted(unexpected_periods)}"
            )
        self._assign(name, df.schema, retained_folders + new_folders)

    def commit(self, notes: Mapping[str, Any] | None = None) -> Snapshot:
        """Atomically commit all changes in this draft, together with the ``notes`` metadata."""
        manifest = {
            "tables": dict(self.tables),
            "notes": {**self.notes, **(notes or {})},
        }
        version = self.version + 1
        manifest_path = SharedPath(
            self.spark, f"{self.root}/versions/{_manifest_file_name(version)}"
        )
        try:
            manifest_path.create_text(json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} already has a version {version}"
            ) from error
        return Snapshot(self.spark, self.root, version, **manifest)

    def _assign(self, name: str, schema: StructType, folders: list[str]) -> None:
        self.tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
        }

    def _folders(self, name: str, incoming_df: DataFrame) -> list[str]:
        """Validate ``incoming_df`` against a table's schema and return the existing folders."""
        if name not in self:
            return []
        stored_schema = StructType.fromJson(self.tables[name]["schema"]).simpleString()
        if stored_schema != incoming_df.schema.simpleString():
            raise ValueError(
                f"{name} holds {stored_schema}, not {incoming_df.schema.simpleString()}"
            )
        return self.tables[name]["folders"]

    def _write(
        self, name: str, df: DataFrame, period: Column | None, order: Sequence[str]
    ) -> list[str]:
        folder = f"data/{name}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if period is None:
            df.write.parquet(path)
            return [folder]
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        rebalanced_df = df.withColumn(_PERIOD_COLUMN, period).hint(
            "rebalance", _PERIOD_COLUMN
        )
        rebalanced_df.sortWithinPartitions(_PERIOD_COLUMN, *order).write.partitionBy(
            _PERIOD_COLUMN
        ).parquet(path)
        period_folders = SharedPath(self.spark, path).names(f"{_PERIOD_COLUMN}=*")
        return [f"{folder}/{period_folder}" for period_folder in period_folders]


class TableStore:
    """Versioned tables stored under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "store")
        )
        self._versions = SharedPath(spark, f"{self.root}/versions")
        self._last_seen = 0

    def latest(self) -> Snapshot:
        """Return the latest snapshot, which remains readable after later commits."""
        return Snapshot(self.spark, self.root, **self._newest_version())

    def draft(self) -> Draft:
        """Create a draft of the next version, based on the latest snapshot."""
        return Draft(self.spark, self.root, **self._newest_version())

    def read(self, name: str) -> DataFrame:
        """Read a table's latest version. Use :meth:`latest` for consistent multi-table reads."""
        return self.latest().read(name)

    def keep(self, name: str, df: DataFrame, period: Column | None = None) -> DataFrame:
        """Overwrite one table with ``df``, commit, and return the committed table."""
        draft = self.draft()
        draft.replace(name, df, period)
        return draft.commit().read(name)

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List data folders referenced only by versions older than the latest ``keep_versions``.

        Retention cleanup may delete them once no reader is using those older versions.
        """
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        history = [
            self._version(name)["tables"] for name in self._versions.names("*.json")
        ]
        referenced = [
            {f for table in tables.values() for f in table["folders"]}
            for tables in history
        ]
        superseded = (
            set()
            .union(*referenced[:-keep_versions])
            .difference(*referenced[-keep_versions:])
        )
        return sorted(f"{self.root}/{folder}" for folder in superseded)

    def _newest_version(self) -> dict[str, Any]:
        """Load the latest manifest. Once a version is known, probe forward instead of listing."""
        version = self._last_seen or int(
            (self._versions.last_name("*.json") or "0").split(".")[0]
        )
        while (self._versions / _manifest_file_name(version + 1)).exists():
            version += 1
        self._last_seen = version
        return self._version(_manifest_file_name(version)) if version else {}

    def _version(self, file_name: str) -> dict[str, Any]:
        manifest = json.loads((self._versions / file_name).read_text())
        return {"version": int(file_name.removesuffix(".json")), **manifest}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from joins."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def collect_periods(df: DataFrame, period: Column) -> set[str]:
    """Collect the distinct calendar periods in ``df`` as strings for :meth:`Snapshot.read`."""
    return {row[0] for row in df.select(period.cast("string")).distinct().collect()}


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_period(folder: str) -> str:
    _, separator, period = folder.rpartition(f"/{_PERIOD_COLUMN}=")
    if not separator:
        raise ValueError(f"{folder} was not written by period")
    return period
