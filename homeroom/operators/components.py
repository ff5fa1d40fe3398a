"""Connected components of a graph, computed by iterative contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from homeroom.sources.storage import ScratchFolder, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` linked by ``edges`` (columns ``a``, ``b``).

    Each step relabels every node with the lowest-ranked id among itself and its neighbours, then
    drops the resulting self-loops. The rank is a hash seeded by the step, so even a long chain of
    ascending ids shrinks by a constant factor each time, and the number of steps is logarithmic
    in the size of the largest component (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The first step ranks by raw id, which immediately resolves all
    components that are stars centred on their smallest id.
    """
    edges = materialize(edges.filter(col("a") != col("b")))
    label_maps = []
    with ScratchFolder(edges.sparkSession, "component-edges") as scratch:
        while not edges.isEmpty():
            label_maps.append(
                materialize(_first_neighbours(edges, step=len(label_maps)))
            )
            # Write a table to reset the size statistics. A checkpoint would keep the optimizer's
            # estimate, which each step's joins cube until the number is so large it stalls planning.
            edges = scratch.table(_contract_edges(edges, label_maps[-1]))
    if not label_maps:
        return edges.toDF("node", "component")

    # Later steps cover fewer nodes, so composing the mappings in reverse keeps most joins small.
    labels = label_maps.pop()
    while label_maps:
        final_labels = labels.toDF("name", "final_name")
        joined = label_maps.pop().join(final_labels, "name", "left")
        labels = materialize(
            joined.select("node", coalesce("final_name", "name").alias("name"))
        )
    return labels.toDF("node", "component")


def _first_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to a new ``name``: the lowest-ranked id among itself and its neighbours."""
    a, b = col("a"), col("b")
    rank_a, rank_b = (xxhash64(lit(step), node) if step else node for node in (a, b))
    candidates = edges.select(
        explode(array(a, b)).alias("node"),
        when(rank_a < rank_b, a).otherwise(b).alias("name"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("name", "rank").alias("name"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges."""
    relabelled = edges.join(labels.toDF("a", "new_a"), "a").join(
        labels.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
