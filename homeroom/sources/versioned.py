"""A Parquet table with atomic merges, for clusters without a table format."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from homeroom.sources.storage import Folder, write_partitions

log = logging.getLogger(__name__)


class VersionedTable:
    """A single-writer table in which each write has a label and is applied exactly once.

    Each write creates new folders and then adds a commit file listing the table's current
    folders. Readers see the previous version until that file exists. Writes are idempotent:
    an already committed label is skipped, so an interrupted job can simply be rerun.
    This class never deletes data; ``superseded`` lists what a cleanup job may remove.

    ``partition_expr`` is a non-null, low-cardinality integer expression, such as a month number.
    A merge reads and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = partition_expr
        self._commits = Folder(spark, f"{path}/commits")

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return [_get_commit_label(name) for name in self._commits.names()]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the partitions present in ``near``."""
        return self._read(self._folders_near(near))

    def append(self, label: str, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        if label not in self.labels():
            self._commit(label, df, kept=self._folders())

    def merge(
        self,
        label: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
        if label not in self.labels():
            affected_folders = self._folders_near(changes)
            self._commit(
                label,
                merge_fn(self._read(affected_folders), changes),
                self._folders() - affected_folders,
            )

    def replace(self, label: str, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the current version."""
        if label not in self.labels():
            self._commit(label, df, kept=set())

    def superseded(self) -> list[str]:
        """Return the paths of folders referenced only by earlier versions."""
        manifests = (
            json.loads(self._commits.read_text(name)) for name in self._commits.names()
        )
        stale_folders = set().union(*manifests) - self._folders()
        return [f"{self._path}/{folder}" for folder in sorted(stale_folders)]

    def _folders(self, before: str | None = None) -> set[str]:
        """Return the current version's folders, or those just before the commit labeled ``before``."""
        commits = list(
            takewhile(
                lambda name: _get_commit_label(name) != before, self._commits.names()
            )
        )
        return (
            set(json.loads(self._commits.read_text(commits[-1]))) if commits else set()
        )

    def _folders_near(
        self, df: DataFrame | None, before: str | None = None
    ) -> set[str]:
        folders = self._folders(before)
        if df is None or self._partition is None or not folders:
            return folders
        partition_values = {
            str(value) for (value,) in df.select(self._partition).distinct().collect()
        }
        return {
            folder
            for folder in folders
            if get_partition_value(folder) in partition_values
        }

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in sorted(folders)]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(self, label: str, df: DataFrame, kept: set[str]) -> None:
        version = f"{len(self._commits.names()):09d}"
        attempt_path = f"data/{version}-{uuid.uuid4().hex}"
        target = Folder(self._spark, f"{self._path}/{attempt_path}")
        output_df = df.withColumn(
            "part", lit(0) if self._partition is None else self._partition
        )
        write_partitions(output_df, target.path, "part")
        new_folders = {f"{attempt_path}/{name}" for name in target.names()}
        self._commits.add_text(
            f"{version}-{label}", json.dumps(sorted(kept | new_folders))
        )
        log.info(
            "Committed %s to %s in %d partitions", label, self._path, len(new_folders)
        )


def get_partition_value(folder: str) -> str:
    """Extract the partition value from a partition folder's path."""
    return folder.rpartition("=")[2]


def _get_commit_label(commit_name: str) -> str:
    return commit_name.partition("-")[2]
