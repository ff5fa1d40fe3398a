"""Tests for substring deduplication against a reference that indexes every word n-gram."""

import random
from collections import Counter
from itertools import groupby

import pytest

from homeroom.llm.queries import repeated_passages
from homeroom.llm.queries_sql import REPEATED_PASSAGES_SQL
from homeroom.llm.substrings import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, query_documents, random_text, write_corpus


def split(text):
    return tuple((text or "").encode().split())


def reference_substring_dedup(rows, width):
    def get_ngrams(words):
        return [
            (start, words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_by_ngram = {}
    for doc_id, words in sorted((i, split(text)) for i, text in rows if i is not None):
        for _, ngram in get_ngrams(words):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split(text)
        drop_mask = [False] * len(words)
        for start, ngram in get_ngrams(words) if doc_id is not None else []:
            if first_doc_by_ngram[ngram] < doc_id:
                drop_mask[start : start + width] = [True] * width
        runs = [
            list(run)
            for drop, run in groupby(range(len(words)), drop_mask.__getitem__)
            if drop
        ]
        retained_words = tuple(word for word, drop in zip(words, drop_mask) if not drop)
        yield doc_id, len(words), sum(drop_mask), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_words


def assert_matches_reference(spark, rows, width, partitions=3):
    result = remove_repeated_passages(
        documents(spark, rows, partitions), width
    ).collect()
    actual = Counter(
        (*row[:3], tuple(row.intervals), split(row.text)) for row in result
    )
    assert actual == Counter(reference_substring_dedup(rows, width))


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplicates_random_text_with_duplicate_and_null_ids(spark, partitions):
    rng = random.Random(partitions)
    tokens = ["a ", "b\n", "A\t ", "é  ", "c\x0b"]
    rows = [
        (rng.choice([None, *range(-40, 40)]), "".join(rng.choices(tokens, k=size % 40)))
        for size in range(150)
    ]
    assert_matches_reference(
        spark, [*rows, *rows[:20], (7, None), (8, "  ")], 5, partitions
    )


def test_deduplicates_frequent_passage_including_at_end_of_long_document(spark):
    passage = random_text("passage", 60)
    rows = [
        (n, f"{random_text(n, 20)} {passage} {random_text(-n, n % 15)}")
        for n in range(1, 600)
    ]
    assert_matches_reference(
        spark, [*rows, (1000, f"{random_text(1000, 400_000)} {passage}")], 13
    )


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, "x y z x y z"), (2, " First\n\nx  y\nz last\tline\n")]
    result_df = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert sorted(result_df.collect()) == [rows[0], (2, " First\n\nlast\tline\n")]


def test_report_matches_reference_sql(spark, network_dir, tmp_path):
    for data_dir in (network_dir, write_corpus(tmp_path)):
        expected = query_documents(REPEATED_PASSAGES_SQL, data_dir)
        assert_same_rows(repeated_passages(spark, data_dir).toArrow(), expected)
