"""Tests for the toxicity and quality classifiers on held-out texts. The toxic words are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from homeroom.llm import quality
from homeroom.llm.fitting import SampleLimits, sample_labelled_texts, sigmoid
from homeroom.llm.queries import quality_grades, toxicity_scores
from homeroom.llm.toxicity import TOXICITY_THRESHOLD, drop_toxic, fit_toxicity
from tests.llm.corpora import (
    documents,
    make_df,
    random_text,
    read_stored_rows,
    words,
    write_corpus,
)

TOXIC_WORDS = ("snorgleworm", "quibblesplat", "grumpledork")
MISSPELLED_TOXIC_WORDS = ("snorglewurm", "kwibblesplat", "GRUMPLEDOOORK!!")


def text_with_word(seed, word):
    return f"{random_text(seed, 15)} {word} {random_text(-seed, 15)}"


def graded_text(seed, grade):
    """Generate text with a quality grade from 0 to 3; lower grades replace more words with noise."""
    rng = random.Random(seed)
    return " ".join(
        w if rng.random() > (3 - grade) / 4 else "#?!" for w in words(seed, 200)
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


TRAINING_TEXTS = [
    (n, text_with_word(n, TOXIC_WORDS[n % 3] if n % 5 == 0 else ""))
    for n in range(1, 401)
]
TRAINING_LABELS = [(n, 1, int(n % 5 == 0)) for n in range(1, 401)]


@pytest.fixture(scope="module")
def toxicity(spark):
    edge_case_labels = [
        (None, 1, 1),
        (1, 1, None),
        (5, 1, 1),
        (9999, 1, 1),
        (500, 1, 0),
    ]
    docs = documents(spark, [*TRAINING_TEXTS, (None, "text"), (500, None)])
    return fit_toxicity(
        docs, make_df(spark, "labels", TRAINING_LABELS + edge_case_labels)
    )


def test_drop_toxic_detects_unseen_misspellings_and_keeps_clean_texts(spark, toxicity):
    clean_rows = [(n, random_text(n, 30)) for n in range(1000, 1100)]
    clean_rows += [(None, None), (1, ""), (1, ""), (2, random_text(2, 400_000))]
    toxic_rows = [
        (n, text_with_word(n, word))
        for n, word in enumerate((TOXIC_WORDS + MISSPELLED_TOXIC_WORDS) * 3, 2000)
    ]
    docs = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs, toxicity)
    assert filtered_df.columns == docs.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )


def test_long_text_is_not_truncated_and_text_without_words_scores_zero(spark, toxicity):
    long_text = random_text(1, 100_000)
    toxic_text = " ".join(TOXIC_WORDS * 300)
    docs = documents(
        spark,
        enumerate(
            [
                f"{toxic_text} {long_text}",
                f"{long_text} {toxic_text}",
                long_text,
                None,
                "?!",
            ]
        ),
    )
    scores = dict(docs.select("doc_id", toxicity.score("text")).collect())
    assert scores[0] == pytest.approx(scores[1]) and scores[1] > scores[2]
    assert scores[3] == scores[4] == 0


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [*TRAINING_TEXTS, *[(n, "a common copy") for n in range(1000, 1400)]]
    labels = make_df(spark, "labels", [(doc_id, 1, 0) for doc_id, _ in rows])

    def collect_sample(partitions, limits):
        sample_df = sample_labelled_texts(
            documents(spark, rows, partitions), labels, "toxic", limits
        )
        return [row.text for row in sorted(sample_df.collect())]

    full_sample = collect_sample(2, SampleLimits())
    assert sorted(full_sample) == sorted({text for _, text in rows})
    assert collect_sample(5, SampleLimits(rows=50)) == full_sample[:50]
    assert (
        2500
        < len("".join(collect_sample(1, SampleLimits(text_bytes=3000))).encode())
        <= 3000
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def collect_scores(labels):
        data_dir = tmp_path_factory.mktemp("corpus")
        corpus = write_corpus(data_dir, documents=TRAINING_TEXTS, labels=labels)
        return sorted(toxicity_scores(spark, corpus).collect())

    flipped_labels = [
        (n, grade, toxic ^ is_held_out(n)) for n, grade, toxic in TRAINING_LABELS
    ]
    rows = collect_scores(TRAINING_LABELS)
    assert rows == collect_scores(flipped_labels)
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= TOXICITY_THRESHOLD) for row in rows)


@pytest.mark.parametrize(
    "report, verdict, label",
    [(toxicity_scores, "predicted", "toxic"), (quality_grades, "selected", "quality")],
)
def test_reports_are_accurate_on_held_out_documents(
    spark, network_dir, report, verdict, label
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_stored_rows(network_dir, "labels")
    }
    rows = [
        r
        for r in report(spark, network_dir).collect()
        if r.held_out and r.doc_id in true_labels
    ]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row[verdict] == value
                    for row in rows
                    if true_labels[row.doc_id] == value
                ]
            )
            > 0.6
        )
    assert np.mean([row[verdict] == true_labels[row.doc_id] for row in rows]) > 0.92


def test_reports_handle_unlabelled_and_empty_corpora(spark, tmp_path_factory):
    unlabelled_corpus = write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=[(None, "a"), (1, None)]
    )
    assert [
        row.predicted for row in toxicity_scores(spark, unlabelled_corpus).collect()
    ] == [0, 0]
    assert [
        row.expected_grade for row in quality_grades(spark, unlabelled_corpus).collect()
    ] == [0, 0]
    empty_corpus = write_corpus(tmp_path_factory.mktemp("corpus"))
    assert (
        toxicity_scores(spark, empty_corpus).collect()
        == quality_grades(spark, empty_corpus).collect()
        == []
    )


def test_ordinal_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])
    params = np.array([0.3, -1.0, 2.0, 0.1, 4.0, -1.0, 0.5, 2.0])

    def loss(values):
        latent_scores = values[:5]
        thresholds = np.array([-np.inf, *values[5:], np.inf])
        probabilities = sigmoid(thresholds[levels + 1] - latent_scores) - sigmoid(
            thresholds[levels] - latent_scores
        )
        return -np.log(probabilities).sum()

    numerical = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(8) * 1e-6
    ]
    analytical = np.concatenate(quality.loss_gradients(params[:5], params[5:], levels))
    np.testing.assert_allclose(analytical, numerical, atol=1e-6)


def test_quality_model_classifies_four_grades_and_selects_by_tail_probability(spark):
    grades = np.array([1, 2, 5, 9])
    docs = documents(spark, [(n, graded_text(n, n % 4)) for n in range(400)])
    rating_rows = [(n, int(grades[n % 4]), 0) for n in range(400)] + [
        (1, None, 0),
        (None, 7, 0),
    ]
    ratings_df = make_df(spark, "labels", rating_rows).withColumnRenamed(
        "quality", "grade"
    )
    model = quality.fit_quality(docs, ratings_df)
    assert (
        np.array_equal(model.grades, grades) and (np.diff(model.thresholds) > 0).all()
    )

    unseen_texts = {n: graded_text(n, n % 4) for n in range(1000, 1200)}
    probabilities = model.grade_chances(pa.array(unseen_texts.values()))
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert (
        np.mean(probabilities.argmax(axis=1) == np.array(list(unseen_texts)) % 4) > 0.95
    )

    edge_case_rows = [(None, None), (1, " "), (1, " "), (2, "#?! " * 600_000)]
    docs = documents(spark, [*unseen_texts.items(), *edge_case_rows])
    predictions = dict(
        docs.select("doc_id", model.assess("text", least_grade=5)).collect()
    )
    assert predictions[None] == predictions[1] == (1.0, 0.0)
    assert predictions[1002] == pytest.approx(
        (probabilities[2] @ grades, probabilities[2, 2:].sum())
    )
    selected_df = quality.select_by_quality(docs, model, least_grade=5)
    assert selected_df.columns == docs.columns
    assert (
        len(
            {row.doc_id for row in selected_df.collect()}
            ^ {n for n in unseen_texts if n % 4 >= 2}
        )
        <= 4
    )
