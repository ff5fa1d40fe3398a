"""Tests for near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from homeroom.llm.near_duplicates import (
    BlockSize,
    drop_near_duplicates,
    near_duplicate_groups,
)
from homeroom.llm.queries import near_duplicate_components
from homeroom.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from homeroom.llm.sketches import SimilarityConfig, overlap_counts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    query_documents,
    random_text,
    words,
    write_corpus,
)


def brute_force_near_duplicates(rows, similarity):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        width = similarity.shingle_words
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        return {tuple(tokens[start : start + width]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        candidates, 2
    ):
        overlap = len(left_shingles & right_shingles)
        if 100 * overlap >= similarity.percent * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            if min_label != max_label:
                labels = {
                    key: min_label if label == max_label else label
                    for key, label in labels.items()
                }
    return Counter(
        (doc_id, len(shingles), labels[doc_id], doc_id == labels[doc_id])
        for doc_id, shingles in shingle_sets
    )


def mutate_text(base_tokens, num_changes, rng):
    tokens = list(base_tokens)
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_corpus():
    """Build clusters above and below the threshold, a long chain, boilerplate, short texts and duplicates."""
    rng = random.Random(5)
    chain_tokens = words("chain", 700)
    texts = [mutate_text(words("tight", 300), 1, rng) for _ in range(80)]
    texts += [
        mutate_text(words("loose", 200), rng.randint(1, 7), rng) for _ in range(120)
    ]
    texts += [
        mutate_text(words("short", 40), rng.randint(0, 2), rng) for _ in range(40)
    ]
    texts += [
        " ".join(chain_tokens[start : start + 150]) for start in range(0, 550, 11)
    ]
    texts += [f"{random_text('footer', 60)} {random_text(n, n)}" for n in range(60)]
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "one two",
        "É",
        "é",
        *[random_text("copy", 30)] * 150,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -50),
        (None, random_text("copy", 30)),
        (3, "one two"),
        (3, "one"),
    ]


@pytest.mark.parametrize(
    "similarity, block",
    [
        (SimilarityConfig(3, 85), BlockSize()),
        (SimilarityConfig(3, 85), BlockSize(documents=25, text_bytes=20_000)),
        (SimilarityConfig(), BlockSize(documents=70)),
    ],
)
def test_groups_match_brute_force(spark, similarity, block):
    rows = edge_case_corpus()
    groups = near_duplicate_groups(documents(spark, rows), similarity, block)
    assert Counter(map(tuple, groups.collect())) == brute_force_near_duplicates(
        rows, similarity
    )


def test_overlap_counts_match_matrix_product():
    rng = np.random.default_rng(1)
    membership = rng.random((60, 5000)) < rng.random(5000)
    expected = membership.astype(int) @ membership.T
    off_diagonal = ~np.eye(60, dtype=bool)
    assert np.array_equal(
        overlap_counts(*np.nonzero(membership), 60)[off_diagonal],
        expected[off_diagonal],
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    long_text = random_text(1, 400_000)
    at_threshold, below_threshold = (
        [f"{prefix}{n}" for n in range(104)] for prefix in ("at", "below")
    )
    expected_rows = [
        (1, long_text),
        (3, "b"),
        (4, None),
        (5, ""),
        (6, ""),
        (None, "b"),
        (7, " ".join(at_threshold)),
    ]
    expected_rows += [
        (9, " ".join(below_threshold)),
        (10, " ".join(below_threshold[:83])),
    ]
    duplicate_rows = [
        (2, f"{long_text} more"),
        (3, "b"),
        (3, "c"),
        (8, " ".join(at_threshold[:84])),
        (11, "B"),
    ]
    docs = documents(spark, expected_rows + duplicate_rows).select(
        "text", "doc_id", "count", "kept", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected_rows)


def test_report_matches_reference_sql(spark, network_dir, tmp_path):
    for data_dir in (network_dir, write_corpus(tmp_path)):
        expected = query_documents(NEAR_DUPLICATE_COMPONENTS_SQL, data_dir)
        assert_same_rows(near_duplicate_components(spark, data_dir).toArrow(), expected)
