"""Versioned Parquet tables with atomic commits, so interrupted jobs never expose partial writes.

Spark's overwrite mode deletes a table before it has written the replacement. Here every write
goes to a new directory, ``<table>/v<number>``, and ends by adding a small commit file that lists
the table's current data directories. Readers use the latest commit file, so incomplete writes are
invisible and a job may read the table it is overwriting. Nothing is ever deleted;
:meth:`Table.unused_folders` lists what a retention policy can remove. Concurrent writers to the
same table are not supported.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runrate.session import run_concurrently
from runrate.sources.folders import Folder
from runrate.sources.scratch import new_scratch_path
from runrate.sources.splits import Split

_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class _Commit:
    version: str
    folders: list[str]
    schema: dict
    split_by: str | None
    progress: int | None


class Table:
    """A versioned table, optionally partitioned by a :class:`Split` column added on write.

    Each write may record a ``progress`` marker, such as the month or micro-batch it completes. The
    marker is committed atomically with the data, so a restarted job knows exactly where to resume.

    Set ``gather`` to rebalance by the partition column when input tasks span many partitions. This
    costs a shuffle, in which a large partition gets many tasks, but avoids every task writing a
    file to every partition.
    """

    def __init__(
        self, spark: SparkSession, location: str, split: Split | None = None
    ) -> None:
        self.split = split
        self._spark = spark
        self._folder = Folder(spark, location)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._last_commit() is not None

    def progress(self) -> int | None:
        """Return the progress marker of the latest commit, if any."""
        commit = self._last_commit()
        return commit.progress if commit else None

    def awaits(self, step: int) -> bool:
        """Return whether ``step`` is still pending according to the progress marker."""
        progress = self.progress()
        return progress is None or progress < step

    def splits(self) -> set[str]:
        """Return the values of the non-empty partitions."""
        return {name.rpartition("=")[2] for name in self._current().folders}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        commit = self._current()
        return self._scan(
            commit,
            [name for name in commit.folders if _in_partitions(name, partitions)],
        )

    def read_last_write(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        commit = self._current()
        return self._scan(
            commit, [name for name in commit.folders if commit.version in name]
        )

    def replace(
        self, df: DataFrame, progress: int | None = None, *, gather: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        commit = self._write(df, [], progress, gather)
        return self._scan(commit, commit.folders)

    def create_if_absent(self, df: DataFrame) -> DataFrame:
        """Write ``df`` unless the table exists, and return the current snapshot."""
        return self.read() if self.exists() else self.replace(df)

    def append(
        self, df: DataFrame, progress: int | None = None, *, gather: bool = False
    ) -> None:
        """Append ``df`` to the table."""
        self.replace_splits(df, [], progress, gather=gather)

    def replace_splits(
        self,
        df: DataFrame,
        partitions: Collection[str],
        progress: int | None = None,
        *,
        gather: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other files untouched."""
        commit, retained_dirs = self._last_commit(), []
        if commit:
            if commit.split_by != self._split_by:
                raise ValueError(
                    f"{self._folder.location} is split by {commit.split_by}"
                )
            retained_dirs = [
                name for name in commit.folders if not _in_partitions(name, partitions)
            ]
        self._write(df, retained_dirs, progress, gather)

    def unused_folders(self) -> list[str]:
        """Return the paths of older versions, superseded or uncommitted, with no live data."""
        commit = self._current()
        live_versions = {name.split("/")[0] for name in commit.folders}
        older_versions = (
            version for version in self._versions() if version < commit.version
        )
        return [
            self._folder.path(version)
            for version in older_versions
            if version not in live_versions
        ]

    @property
    def _split_by(self) -> str | None:
        return self.split.name if self.split else None

    def _write(
        self,
        df: DataFrame,
        retained_dirs: list[str],
        progress: int | None,
        gather: bool,
    ) -> _Commit:
        version_number = (
            max((int(version[1:]) for version in self._versions()), default=0) + 1
        )
        version = f"v{version_number:010d}"
        if self.split:
            df = df.withColumn(self.split.name, self.split.value)
            df = df.hint("rebalance", self.split.name) if gather else df
        df.write.parquet(self._folder.path(version), partitionBy=self._split_by)
        new_dirs = [version]
        if self.split:
            new_dirs = [
                f"{version}/{name}" for name in self._folder.matching(f"{version}/*=*")
            ]
        commit = _Commit(
            version,
            retained_dirs + new_dirs,
            df.schema.jsonValue(),
            self._split_by,
            progress,
        )
        self._folder.create_text(
            f"{version}/{_COMMIT_FILE}", json.dumps(asdict(commit))
        )
        return commit

    def _scan(self, commit: _Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        # ignoreInvalidPartitionPaths allows partitions under different version directories.
        reader = self._spark.read.options(
            basePath=self._folder.location, ignoreInvalidPartitionPaths=True
        )
        return (
            reader.schema(schema)
            .parquet(*map(self._folder.path, folders))
            .select(*schema.names)
        )

    def _versions(self) -> list[str]:
        return self._folder.matching("v[0-9]*")

    def _last_commit(self) -> _Commit | None:
        for version in reversed(self._versions()):
            if self._folder.has(f"{version}/{_COMMIT_FILE}"):
                return _Commit(
                    **json.loads(self._folder.read_text(f"{version}/{_COMMIT_FILE}"))
                )
        return None

    def _current(self) -> _Commit:
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(
                f"no table has been published at {self._folder.location}"
            )
        return commit


def _in_partitions(folder: str, partitions: Collection[str] | None) -> bool:
    return partitions is None or folder.rpartition("=")[2] in partitions


class Warehouse:
    """A directory of versioned tables. The location defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = str(location or new_scratch_path(spark)).rstrip("/")

    def table(self, name: str, split: Split | None = None) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, f"{self.location}/{name}", split)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def names(self) -> list[str]:
        """List the names of the published tables."""
        candidates = Folder(self.spark, self.location).matching("[a-z]*")
        return [name for name in candidates if self.table(name).exists()]

    def publish(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table, optionally partitioned, and return the new snapshot."""
        return self.table(
            name, Split.by_column(split_by) if split_by else None
        ).replace(df)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or replace several tables concurrently and return their new snapshots."""
        writes = (partial(self.publish, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read the versioned table at ``path``, falling back to plain Parquet if there is none."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
