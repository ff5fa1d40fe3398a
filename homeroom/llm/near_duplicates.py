"""Near-duplicate document clustering with bottom-k MinHash.

1. Sketch each document with a single hash function and deduplicate identical shingle sets.
2. Build inverted lists over the rarer sketch values to find overlapping documents.
3. Within each list, estimate similarity from union sketches to form candidate clusters.
4. Within each candidate cluster, verify edges with exact Jaccard similarity on the full texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from homeroom.llm.batches import select_id_and_text, map_chunks
from homeroom.llm.linking import build_spanning_edges
from homeroom.llm.sketches import SKETCH_SCHEMA, SimilarityConfig
from homeroom.operators.components import connected_components
from homeroom.operators.joins import broadcast_if_small
from homeroom.sources.storage import (
    ScratchFolder,
    materialize,
    new_folder,
    write_new_table,
)


@dataclass(frozen=True)
class BlockSize:
    """Approximate block size in documents and text bytes. Each task holds two blocks."""

    documents: int = 1500
    text_bytes: int = 3 << 20


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null texts and texts without words have no shingles or edges. Rows sharing an id are treated as
    one document with the edges of all their texts. Rows with a null id have no component and are
    kept.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    with ScratchFolder(spark, "near-duplicates") as scratch:
        sketches = scratch.table(map_chunks(texts, similarity.sketch, SKETCH_SCHEMA))
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        unique_sketches = scratch.table(_deduplicate_sketches(valid_sketches))
        duplicate_edges = valid_sketches.select(
            "digest", col("doc_id").alias("a")
        ).join(unique_sketches.select("digest", col("doc_id").alias("b")), "digest")

        inverted_lists = _build_inverted_lists(
            scratch.table(_build_prefix_postings(unique_sketches, similarity, scratch)),
            scratch,
        )
        inverted_lists = inverted_lists.withColumn(
            "load", lit(1 / block_size.documents)
        )
        sketch_data = unique_sketches.select("doc_id", "n_shingles", "sketch")
        candidate_edges = build_spanning_edges(
            inverted_lists, sketch_data, similarity.estimated_groups, scratch
        )

        candidate_groups = connected_components(candidate_edges).toDF("doc_id", "group")
        candidate_texts = scratch.table(
            texts.join(broadcast_if_small(candidate_groups), "doc_id").distinct()
        )
        load = greatest(
            octet_length("text") / block_size.text_bytes, lit(1 / block_size.documents)
        )
        members = candidate_texts.select("group", "doc_id", load.alias("load"))
        verified_edges = build_spanning_edges(
            members, candidate_texts.drop("group"), similarity.exact_groups, scratch
        )

        components = _assign_component_ids(
            verified_edges.unionByName(duplicate_edges.drop("digest")), scratch
        )
        component_id = coalesce("component_id", "doc_id")
        groups = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return write_new_table(groups, new_folder(spark, "near-duplicate-groups"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    Ties on ``doc_id`` are broken by the smallest text. All rows with a null id are kept.
    """
    status_counts = (
        near_duplicate_groups(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = materialize(status_counts.filter(~col("kept") | (col("count") > 1)))
    unaffected_docs = _filter_by_doc_id(docs, affected_ids, "left_anti")
    if affected_ids.filter("kept").isEmpty():
        return unaffected_docs
    tied_docs = _filter_by_doc_id(docs, affected_ids.filter("kept"), "left_semi")
    rows = tied_docs.select(
        "doc_id", struct("text").alias("order"), struct("*").alias("row")
    )
    deduplicated_docs = (
        rows.groupBy("doc_id").agg(min_by("row", "order").alias("row")).select("row.*")
    )
    return unaffected_docs.union(deduplicated_docs)


def _filter_by_doc_id(docs: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``, preserving the column order of ``docs``."""
    ids = broadcast_if_small(filter_df.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    sketch_aggs = (any_value(name).alias(name) for name in ("n_shingles", "sketch"))
    return sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)


def _build_prefix_postings(
    sketches: DataFrame, similarity: SimilarityConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return the (``value``, ``doc_id``) postings needed for each matching pair to share a list.

    Prefix filtering: a document that must share n values with any match can omit its n - 1 most
    frequent ones, since the rarest shared value is still indexed for both. This keeps boilerplate
    and common phrases out of the lists. Values unique to one document are also omitted.
    """
    size = col("n_shingles")
    percent = similarity.percent
    min_set_overlap = ceil(size * percent / 100)
    matches_fit_sketch = size * 100 <= percent * similarity.sketch_size
    min_sketch_overlap = least(min_set_overlap, lit(similarity.least_shared))
    min_overlap = when(matches_fit_sketch, min_set_overlap).otherwise(
        min_sketch_overlap
    )

    postings = sketches.select(
        "doc_id", min_overlap.alias("needed"), explode("sketch").alias("value")
    )
    shared_value_counts = scratch.table(
        postings.groupBy("value").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "value")
    return (
        postings.join(shared_value_counts, "value")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= col("needed"))
        .select("value", "doc_id")
        .distinct()
    )


def _build_inverted_lists(postings: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return ``group`` and ``doc_id`` for lists of two or more documents, deduplicated by membership."""
    checksums = (
        bit_xor(xxhash64(lit(name), "doc_id")).alias(name) for name in ("x", "y")
    )
    distinct_lists = scratch.table(
        postings.groupBy("value")
        .agg(count("*").alias("size"), *checksums)
        .filter(col("size") > 1)
        .groupBy("x", "y")
        .agg(F.min("value").alias("value"))
    )
    return postings.join(distinct_lists, "value", "left_semi").toDF("group", "doc_id")


def _assign_component_ids(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` that has an edge."""
    labels = connected_components(edges).toDF("doc_id", "label")
    component_ids = labels.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labels.join(scratch.table(component_ids), "label").drop("label")
