"""Distributed training of the gradient-boosted attrition classifier.

Training rows are cached on the executors as blocks of binned features. For each tree level, tasks
aggregate gradient histograms, and only the totals are collected to the driver for split finding.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from homeroom.model import growth
from homeroom.model.encoding import (
    CATEGORICAL_FEATURES,
    FEATURES,
    CategoryCodes,
    count_outcomes,
    inputs,
)
from homeroom.model.ensemble import AttritionModel
from homeroom.model.growth import TrainingBlock, TreeGrower
from homeroom.model.trees import Node
from homeroom.sources.storage import enable_checkpoints

log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(growth)

# Minimum rows for a block to justify its own task, and maximum rows per block.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 25_000, 1_000_000

# Maximum partial histograms collected per leaf, and the approximate number summed by each task.
MAX_COLLECTED_PARTS, PARTS_PER_TASK = 2, 100

# Recomputing a lost block from the last checkpoint applies at most this many trees.
ROUNDS_PER_CHECKPOINT = 20


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. Training is deterministic, with no row or feature subsampling."""

    rounds: int = 100
    learning_rate: float = 0.1
    max_leaves: int = 31
    min_leaf_rows: int = 20
    max_bins: int = 255


def fit_model(
    training: DataFrame, settings: BoostingConfig = BoostingConfig()
) -> AttritionModel:
    """Fit boosted trees with logistic loss to ``attrited``. ``training`` should be materialized.

    The base score is the log-odds of the attrition rate and is included in the first tree. The
    same features produce an identical model regardless of ids, row order and partitioning. The
    first ``n`` trees equal the model trained for ``n`` rounds.
    """
    n_students, n_attrited = count_outcomes(training)
    log.info(
        "Fitting %s to %d students, of whom %d left", settings, n_students, n_attrited
    )
    codes = CategoryCodes.learn(training)
    edges = compute_bin_edges(training, settings.max_bins)
    bin_counts = [
        1 + (len(edges[name]) if name in edges else codes.other(name))
        for name in FEATURES
    ]
    grower = TreeGrower(
        bin_counts,
        [FEATURES.index(name) for name in CATEGORICAL_FEATURES],
        settings.learning_rate,
        settings.max_leaves,
        settings.min_leaf_rows,
    )
    base_log_odds = math.log(n_attrited / (n_students - n_attrited))
    trees = []
    enable_checkpoints(training.sparkSession)
    blocks = CachedBlocks(
        _build_binned_blocks(training, n_students, codes, edges, base_log_odds),
        bin_counts,
    )
    try:
        for _ in range(settings.rounds):
            tree = grower.grow(blocks.histograms)
            blocks.add(tree)
            trees.append(_bins_to_thresholds(tree, edges))
    finally:
        blocks.release()
    return AttritionModel(
        codes, [trees[0].shifted(base_log_odds), *trees[1:]], n_students, n_attrited
    )


def compute_bin_edges(training: DataFrame, max_bins: int) -> dict[str, np.ndarray]:
    """Compute approximately equal-frequency bin edges for each numeric feature.

    Edges are derived from exact value counts. Cardinality is bounded: a rate has at most 10,001
    distinct values, and an incident count has fewer than sqrt(2 * total incidents).
    """
    numeric_features = [name for name in FEATURES if name not in CATEGORICAL_FEATURES]
    features = training.select(inputs().alias("inputs")).select("inputs.*")
    value_counts = (
        features.unpivot([], numeric_features, "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    edges = {}
    for name, group in (
        value_counts.toArrow().to_pandas().sort_values("value").groupby("feature")
    ):
        values = group["value"].to_numpy()
        cumulative_counts = group["count"].to_numpy().cumsum()
        bins = np.arange(len(values))
        if len(values) > max_bins:
            bins = (cumulative_counts - 1) * max_bins // cumulative_counts[-1]
        edges[name] = ((values[:-1] + values[1:]) / 2)[np.diff(bins) > 0]
    return edges


class CachedBlocks:
    """Cached training blocks and their current log-odds.

    Training makes hundreds of short passes over the same arrays. An RDD avoids the query planning
    and row conversion that a DataFrame would incur on each pass. Each block is stored as a plain
    tuple of arrays, so executors can deserialize it without this package installed.
    """

    def __init__(self, blocks: RDD[tuple], bin_counts: Sequence[int]):
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
        self._widths, self._rounds = bin_counts, 0

    def histograms(self, tree: Node, leaves: Sequence[int]) -> np.ndarray:
        """Compute histograms for the given leaves of ``tree``, summed across all blocks."""
        bin_counts = self._widths
        partials = self._cached[-1].map(
            lambda arrays: TrainingBlock(*arrays).histograms(tree, leaves, bin_counts)
        )
        totals = _sum_partition_arrays(partials)
        self.release(keep=1)
        return totals

    def add(self, tree: Node) -> None:
        """Lazily add a tree's predictions to all log-odds; the update runs on the next pass."""
        blocks = self._cached[-1].map(
            lambda arrays: tuple(TrainingBlock(*arrays).after(tree))
        )
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        self._rounds += 1
        if self._rounds % ROUNDS_PER_CHECKPOINT == 0:
            blocks.checkpoint()

    def release(self, keep: int = 0) -> None:
        """Unpersist all but the latest ``keep`` cached versions."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _sum_partition_arrays(partials: RDD[np.ndarray]) -> np.ndarray:
    """Sum one array per partition, collecting a bounded number regardless of partition count.

    ``treeReduce`` would collect a full level of its tree on each of hundreds of training passes.
    """
    while partials.getNumPartitions() > MAX_COLLECTED_PARTS:
        n_tasks = math.ceil(partials.getNumPartitions() / PARTS_PER_TASK)
        partials = partials.repartition(n_tasks).mapPartitions(
            lambda arrays: [sum(arrays)]
        )
    return sum(partials.collect())


def _block_count(n_rows: int, n_cores: int) -> int:
    """Choose the number of blocks from the row count and available cores.

    Exceeding ``MAX_COLLECTED_PARTS`` adds a stage to every pass. That overhead outweighs the extra
    parallelism until the rows no longer fit in that many blocks.
    """
    min_blocks = math.ceil(n_rows / MAX_BLOCK_ROWS)
    if min_blocks <= MAX_COLLECTED_PARTS:
        return MAX_COLLECTED_PARTS
    return max(min_blocks, min(n_cores, n_rows // MIN_BLOCK_ROWS))


def _build_binned_blocks(
    training: DataFrame,
    n_rows: int,
    codes: CategoryCodes,
    edges: dict[str, np.ndarray],
    base_log_odds: float,
) -> RDD[tuple]:
    """Build one block per partition. Bins use the smallest dtype, as every pass scans them all."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                np.searchsorted(edges[name], values) if name in edges else values
                for name, values in zip(FEATURES, codes.matrix(batch["inputs"]))
            ]
            columns.append(batch["attrited"].to_numpy(zero_copy_only=False))
            yield pa.record_batch(
                {"cells": [np.column_stack(columns).astype(np.uint16).tobytes()]}
            )

    def assemble_block(rows: Iterable[Row]) -> Iterator[tuple]:
        cells = np.frombuffer(b"".join(row.cells for row in rows), np.uint16)
        matrix = cells.reshape(-1, len(FEATURES) + 1).T.copy()
        bins = matrix[:-1].astype(np.min_scalar_type(matrix.max(initial=0)))
        yield bins, matrix[-1] > 0, np.full(matrix.shape[1], base_log_odds)

    n_partitions = _block_count(
        n_rows, training.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = training.select(inputs().alias("inputs"), "attrited").repartition(
        n_partitions
    )
    return partitioned.mapInArrow(encode_batches, "cells binary").rdd.mapPartitions(
        assemble_block
    )


def _bins_to_thresholds(node: Node, edges: dict[str, np.ndarray]) -> Node:
    """Convert a tree's split thresholds from bin indices to feature values."""
    if node.is_leaf:
        return node
    node = node._replace(
        left=_bins_to_thresholds(node.left, edges),
        right=_bins_to_thresholds(node.right, edges),
    )
    if node.threshold is None:
        return node
    return node._replace(threshold=float(edges[FEATURES[node.feature]][node.threshold]))
