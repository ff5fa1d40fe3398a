"""Find connected components within candidate groups, using size-bounded blocks.

Candidate pairs are never materialized. A group that fits in one block is handled by one task.
Larger groups are split into blocks, with a few pivot documents (the ``scout`` column) replicated
to each. Members linked to the most common pivot are already connected, so only the remaining
minority members need comparing with the other blocks. A huge group of near-duplicates therefore
takes linear time, and connectivity is preserved in every group.

Per-group aggregates are materialized before they are joined back to the members. AQE only splits
a skewed join key when both sides come directly from a shuffle, not from an aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from homeroom.operators.joins import broadcast_if_small
from homeroom.sources.storage import ScratchFolder

# Approximate fraction of a block used by pivots. Every group has at least one pivot.
PIVOT_LOAD = 0.02

# Maps each row of a block to the index of the first row in its connected component.
ComponentLabeller = Callable[[pa.Table], np.ndarray]


def build_spanning_edges(
    members: DataFrame,
    features: DataFrame,
    labeller: ComponentLabeller,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return edges ``a``, ``b`` that span exactly the connected components within each group.

    ``members`` has ``group``, ``doc_id`` and ``load``, the fraction of a block that the document
    uses. ``labeller`` receives the rows of ``features`` for the ``doc_id``s in a block.
    """
    members = scratch.table(_assign_blocks(members, scratch))
    is_pivot = (_doc_hash_fraction() * col("blocks") < PIVOT_LOAD) | (
        _doc_hash_fraction() == col("least_lot")
    )
    tile_ids = when(is_pivot, _all_buckets("blocks")).otherwise(array("block"))
    assignments = members.select(
        "group", "doc_id", is_pivot.alias("scout"), tile_ids.alias("tiles")
    )
    labels = scratch.table(_label_local_components(assignments, features, labeller))

    multi_block_members = members.filter(col("blocks") > 1)
    if not multi_block_members.isEmpty():
        minority_members = scratch.table(
            _find_minority_members(multi_block_members, labels, scratch)
        )
        if not minority_members.isEmpty():
            assignments = _assign_minority_tiles(
                multi_block_members, minority_members, scratch
            )
            labels = labels.union(
                scratch.table(_label_local_components(assignments, features, labeller))
            )
    return labels.select(col("doc_id").alias("a"), col("label").alias("b")).distinct()


def _assign_blocks(members: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Add each member's ``block`` and its group's ``blocks`` count and min hash (``least_lot``)."""
    group_stats = members.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"),
        F.min(_doc_hash_fraction()).alias("least_lot"),
    )
    return members.join(scratch.table(group_stats), "group").withColumn(
        "block", _hash_bucket("blocks")
    )


def _doc_hash_fraction() -> Column:
    """Hash ``doc_id`` to a deterministic value in [0, 1)."""
    return pmod(xxhash64(lit("scout"), "doc_id"), 1 << 40) / (1 << 40)


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_buckets_col)


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0), col(num_buckets_col) - 1)


def _label_local_components(
    assignments: DataFrame, features: DataFrame, labeller: ComponentLabeller
) -> DataFrame:
    """Label each tile's connected components with a member's ``doc_id``, preferring pivots."""

    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("scout", "descending"), ("doc_id", "ascending")])
        labels = tile["doc_id"].take(labeller(tile))
        return tile.select(["group", "doc_id"]).append_column("label", labels)

    assignments = assignments.withColumn("tile", explode("tiles")).drop("tiles")
    tiles = features.join(broadcast_if_small(assignments), "doc_id").groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(label_tile, "group bigint, doc_id bigint, label bigint")


def _find_minority_members(
    members: DataFrame, labels: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the members with any label other than their group's most common label."""
    label_counts = labels.groupBy("group", "label").count()
    top_labels = label_counts.groupBy("group").agg(
        F.max(struct("count", "label"))["label"].alias("core")
    )
    minority_labels = labels.join(scratch.table(top_labels), "group").filter(
        col("label") != col("core")
    )
    return members.join(minority_labels, ["group", "doc_id"], "left_semi")


def _assign_minority_tiles(
    members: DataFrame, minority_members: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Assign tiles that pair each bucket of minority members with each block of their group."""

    def get_tile_id(bucket: Column, block: Column) -> Column:
        return bucket * col("blocks") + block

    bucket_counts = scratch.table(
        minority_members.groupBy("group").agg(ceil(F.sum("load")).alias("parties"))
    )
    block_tiles = transform(
        _all_buckets("parties"), lambda bucket: get_tile_id(bucket, col("block"))
    )
    minority_tiles = transform(
        _all_buckets("blocks"),
        lambda block: get_tile_id(_hash_bucket("parties"), block),
    )
    block_assignments, minority_assignments = (
        df.join(bucket_counts, "group").select("group", "doc_id", tiles.alias("tiles"))
        for df, tiles in ((members, block_tiles), (minority_members, minority_tiles))
    )
    return block_assignments.union(minority_assignments).withColumn("scout", lit(False))
