"""Merge-on-read tables whose write cost scales with the size of the change, not of the table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from homeroom.operators.joins import broadcast_if_small
from homeroom.operators.picks import first_row
from homeroom.sources.storage import Folder
from homeroom.sources.versioned import VersionedTable, get_partition_value

# A partition with this many layers is compacted by the next write to that partition.
MAX_LAYERS = 8


class LayeredTable(VersionedTable):
    """A table that stores each change as a separate layer and merges the layers on read.

    ``merge_fn`` deduplicates or aggregates rows, for example to the latest row or the sum per key.
    It must give the same result if some of the rows were already merged. Compaction merges only
    layers of comparable size, so a row is rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition: Column | None = None,
    ):
        super().__init__(spark, path, schema, partition)
        self._settle = merge_fn

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the merged rows. Single-layer partitions skip the merge to avoid a shuffle."""
        folders = self._folders_near(near)
        single_layers = {
            layers[0] for layers in _group_by_partition(folders) if len(layers) == 1
        }
        return self._read(single_layers).unionByName(
            self._settle(self._read(folders - single_layers))
        )

    def lookup(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Return the merged rows for ``keys``, optionally just prior to the commit labeled ``before``.

        Only partitions containing the keys are scanned, and only matching rows are merged.
        """
        layers_df = self._read(self._folders_near(keys, before))
        return self._settle(
            layers_df.join(broadcast_if_small(keys), keys.columns, "left_semi")
        )

    def add(self, label: str, df: DataFrame, settled: bool = False) -> None:
        """Write ``df`` as a new layer, merging its rows unless ``settled`` marks them pre-merged."""
        if label in self.labels():
            return
        folders, to_compact = self._folders(), set()
        full_partitions = [
            layers
            for layers in _group_by_partition(folders)
            if len(layers) >= MAX_LAYERS
        ]
        if full_partitions:
            affected_folders = self._folders_near(df)
            candidates = (
                layers for layers in full_partitions if layers[0] in affected_folders
            )
            to_compact = {
                folder
                for layers in candidates
                for folder in self._worth_merging(layers)
            }
        if to_compact or not settled:
            df = self._settle(self._read(to_compact).unionByName(df))
        self._commit(label, df, folders - to_compact)

    def _worth_merging(self, layers: Sequence[str]) -> list[str]:
        """Select layers to compact, excluding the largest while it is larger than the rest combined."""
        sizes = (Folder(self._spark, f"{self._path}/{name}").size() for name in layers)
        layers_by_size = sorted(zip(sizes, layers))
        while layers_by_size and layers_by_size[-1][0] > sum(
            size for size, _ in layers_by_size[:-1]
        ):
            layers_by_size.pop()
        return [name for _, name in layers_by_size]


class KeyedTable:
    """A layered table with one row per key and last-write-wins semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        deduplicate = partial(first_row, keys=keys, order=[desc("version")])
        self._layers = LayeredTable(
            spark, path, f"{schema}, version int", deduplicate, partition
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._layers.read().drop("version")

    def upsert(self, label: str, changes: DataFrame) -> None:
        """Insert or replace rows by key. ``changes`` must contain one row per key."""
        self._layers.add(
            label, changes.withColumn("version", lit(len(self._layers.labels())))
        )


def _group_by_partition(folders: Iterable[str]) -> list[list[str]]:
    layers_by_partition = defaultdict(list)
    for folder in folders:
        layers_by_partition[get_partition_value(folder)].append(folder)
    return list(layers_by_partition.values())
