"""Test model promotion based on holdout validation."""

from datetime import date
from functools import partial

import pytest

from homeroom.model.boosting import BoostingConfig
from homeroom.model.ensemble import AttritionModel
from homeroom.plans import serving
from homeroom.plans.features_sql import build_feature_ctes, scoring_features_sql
from homeroom.sources.schemas import to_ddl
from homeroom.sources.storage import Folder
from homeroom.sources.versioned import VersionedTable
from tests.brute_force import pairwise_roc_auc
from tests.comparing import run_sql

FRIDAY = date(2024, 1, 19)
MONDAY = date(2024, 1, 22)
TUESDAY = date(2024, 1, 23)


@pytest.fixture
def promote(spark, network_dir, tmp_path, monkeypatch):
    """Wrap the promotion job to use three boosting rounds and return decisions sorted by date."""
    fast_fit = partial(serving.fit_without_fold, settings=BoostingConfig(rounds=3))
    monkeypatch.setattr(serving, "fit_without_fold", fast_fit)
    job = partial(
        serving.promote_serving_model, spark, network_dir, output=str(tmp_path)
    )
    return lambda *run_dates, roc_floor: sorted(job(run_dates, roc_floor).collect())


def read_stored_scores(spark, output):
    return (
        VersionedTable(spark, f"{output}/scores", to_ddl(serving.SERVED_SCORES_SCHEMA))
        .read()
        .toPandas()
    )


def test_last_promoted_model_keeps_serving(spark, network_dir, tmp_path, promote):
    [first_decision] = promote(FRIDAY, roc_floor=0)
    decisions = promote(FRIDAY, MONDAY, TUESDAY, roc_floor=1)
    assert decisions[0] == first_decision
    assert [row.decision for row in decisions] == ["promoted", "unusable", "rejected"]
    assert decisions[1][1:5] == (0, 0, 0, None)
    assert Folder(spark, f"{tmp_path}/models").names() == [str(FRIDAY)]

    model = AttritionModel.load(spark, f"{tmp_path}/models/{FRIDAY}")

    def score_query(sql):
        return model.score(spark.createDataFrame(run_sql(sql, network_dir))).toPandas()

    ctes = build_feature_ctes(
        "SELECT '2022-2023' AS school_year, DATE '2023-01-19' AS as_of"
    )
    holdout = score_query(f"{ctes} FROM features WHERE sa_scholar_id % 5 = 0")
    expected_counts = (
        model.training_rows + len(holdout),
        len(holdout),
        holdout.attrited.sum(),
    )
    assert first_decision[1:5] == (
        *expected_counts,
        pytest.approx(pairwise_roc_auc(holdout)),
    )

    scores = read_stored_scores(spark, tmp_path)
    assert set(scores.model_date) == {FRIDAY}
    for row in decisions:
        probs = score_query(
            scoring_features_sql(f"['{row.run_date}']")
        ).attrition_probability
        assert row[6:] == (FRIDAY, len(probs), pytest.approx(probs.sum()))
        assert sorted(
            scores.attrition_probability[scores.run_date == row[0]]
        ) == sorted(probs)


def test_no_scores_are_written_before_first_promotion(spark, tmp_path, promote):
    [row] = promote(FRIDAY, roc_floor=1)
    assert row.students > 0 and row.serving_model_date is row.expected_leavers is None
    assert read_stored_scores(spark, tmp_path).empty


def test_restart_does_not_duplicate_rows(spark, tmp_path, promote, run_with_stops):
    decisions = run_with_stops(partial(promote, FRIDAY, MONDAY, roc_floor=0))
    assert [row.serving_model_date for row in decisions] == [FRIDAY, FRIDAY]
    assert len(read_stored_scores(spark, tmp_path)) == sum(
        row.students for row in decisions
    )


def test_model_trained_on_large_dataset_meets_default_auc_threshold(spark, large_dir):
    [row] = serving.promote_serving_model(spark, large_dir, (FRIDAY,)).collect()
    assert row.training_rows >= 5000 and row.decision == "promoted"
