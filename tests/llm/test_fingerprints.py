"""Tests for the algebraic properties of homomorphic fingerprints."""

import pytest
from pyspark.sql.functions import array_repeat, col, lit

from homeroom.llm.fingerprints import (
    LANES,
    delete_paragraphs,
    fingerprint,
    group_fingerprints,
    insert_paragraphs,
    estimate_jaccard,
    to_hex,
)
from tests.llm.corpora import documents, random_text, uses_python_udf


def make_numbered_lines(numbers):
    return "\n".join(f"{number} {random_text(number, 5)}" for number in numbers)


def fingerprints(spark, texts):
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", to_hex(fingerprint("text"))
    )
    assert not uses_python_udf(result_df)
    return [value for _, value in sorted(result_df.collect())]


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    same = fingerprints(spark, ["a\nb é\nb é", "b é\n\na\nb é\n"])
    repeated_texts = ["a\n" * 2**16, "a\n" * 2**17]
    different = fingerprints(
        spark, ["a\nb é", "a\na\nb é", "a b é", "", *repeated_texts]
    )
    assert same[0] == same[1] and len({same[0], *different}) == 7
    assert fingerprints(spark, [None, "", "\n"]) == ["0" * 8 * LANES] * 3
    assert fingerprints(spark, []) == []


def test_incremental_updates_match_full_recomputation(spark):
    after_insert = insert_paragraphs(fingerprint("text"), lit(["d", None, "", "a"]))
    after_delete = delete_paragraphs(after_insert, lit(["b"]))
    after_null_insert = insert_paragraphs(after_delete, lit(None).cast("array<string>"))
    result = (
        documents(spark, [(None, "a\nb\nc")]).select(to_hex(after_null_insert)).first()
    )
    assert list(result) == fingerprints(spark, ["a\na\nc\nd"])


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_lanes = array_repeat(lit(2**31 - 1), LANES)
    paragraph = lit(["a"])
    overflowed = insert_paragraphs(max_lanes, paragraph)
    wrapped, restored = (
        spark.range(1)
        .select(overflowed, delete_paragraphs(overflowed, paragraph))
        .first()
    )
    assert min(wrapped) < 0 and restored == [2**31 - 1] * LANES


def test_group_fingerprint_matches_concatenated_texts(spark):
    rows = [(1, "a\nb"), (1, "c"), (1, "c"), (1, None), (None, "d")]
    groups = group_fingerprints(documents(spark, rows), "doc_id")
    actual = dict(groups.select("doc_id", to_hex(col("fingerprint"))).collect())
    assert [actual[1], actual[None]] == fingerprints(spark, ["c\nb\nc\na", "d"])


def test_jaccard_estimate_approximates_paragraph_overlap(spark):
    rows = [
        (shift, make_numbered_lines(range(shift, shift + 1000)))
        for shift in (0, 10, 250, 500, 1000)
    ]
    similarity_to_base = estimate_jaccard(
        fingerprint("text"), fingerprint(lit(make_numbered_lines(range(1000))))
    )
    similarity_to_empty = estimate_jaccard(fingerprint("text"), fingerprint(lit("")))
    result = (
        documents(spark, [*rows, (None, None)])
        .select("doc_id", similarity_to_base, similarity_to_empty)
        .collect()
    )
    estimates = {shift: values for shift, *values in result}
    assert estimates.pop(0) == [1, 0] and estimates.pop(None) == [0, 1]
    for shift, (estimate, _) in estimates.items():
        assert 0 <= estimate < 1 and estimate == pytest.approx(
            (1000 - shift) / (1000 + shift), abs=0.2
        )
