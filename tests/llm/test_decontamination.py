"""Tests for benchmark decontamination against a dynamic-programming edit distance reference."""

import random

from hypothesis import given
from hypothesis import strategies as st

from homeroom.llm.decontamination import (
    FuzzyMatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    min_substring_edit_distance,
)
from homeroom.llm.queries import benchmark_contamination
from tests.llm.corpora import documents, make_df, random_text, read_stored_rows, words


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (pattern_token != text_token),
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[], ["other"], ["other", tokens[index]]]
        )
    return tokens


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_finds_exactly_the_items_within_edit_budget_regardless_of_block_size(spark):
    rng = random.Random(3)
    items = [words(f"item {size}", size) for size in (5, 8, 13, 20, 33, 70)]
    texts = []
    for n in range(150):
        item = rng.choice(items)
        edited_item = apply_random_edits(item, rng.randint(0, len(item) // 3), rng)
        texts.append(words(n, n % 3 * 9) + edited_item + words(-n, n % 2 * 9))
    expected = {
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := reference_edit_distance(item, text))[0]
        <= FuzzyMatchConfig().budget(len(item))
    }
    assert 75 < len(expected) < 150
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_df(spark, "benchmark", enumerate(map(" ".join, items)))
    for config in (FuzzyMatchConfig(), FuzzyMatchConfig(block_bytes=400)):
        leaks = find_leaks(docs, benchmark, config)
        assert (
            set(leaks.select("doc_id", "item_id", "edits", "end_word").collect())
            == expected
        )


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    item = random_text("item", 20)
    clean_text = random_text("clean", 50)
    short_item = " ".join(clean_text.split()[:4])
    items = [(9, item), (7, item), (7, item), (None, None), (1, ""), (2, short_item)]
    reformatted_item = item.upper().replace(" ", "!! \n")
    clean_rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
    ]
    contaminated_rows = [
        (3, reformatted_item),
        (None, item),
        (5, f"{random_text(1, 400_000)} {item}"),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    benchmark = make_df(spark, "benchmark", items)
    filtered_df = drop_contaminated(docs, benchmark)
    assert filtered_df.columns == docs.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )
    flags = flag_contaminated(docs, benchmark).collect()
    assert len(flags) == 8
    assert {tuple(row) for row in flags if row.contaminated} == {
        (doc_id, True, 2, 7, 0) for doc_id, _ in contaminated_rows
    }


def test_empty_tables_produce_no_contamination(spark):
    rows, no_rows = [(1, random_text(1, 20))], []
    assert (
        drop_contaminated(
            documents(spark, rows), make_df(spark, "benchmark", no_rows)
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            documents(spark, no_rows), make_df(spark, "benchmark", rows)
        ).count()
        == 0
    )


def test_report_flags_all_verbatim_matches(spark, network_dir):
    items = [item["text"] for item in read_stored_rows(network_dir, "benchmark")]
    docs = read_stored_rows(network_dir, "documents")
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    report = benchmark_contamination(spark, network_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
