"""Compare jobs with no SQL equivalent against brute-force pandas references on the same scores."""

from dataclasses import replace
from datetime import date
from functools import partial
from itertools import combinations, product
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from homeroom.functions.commute import COMMUTE_LABELS
from homeroom.functions.risk import DRIVER_COLUMNS, RISK_BANDS
from homeroom.model.boosting import BoostingConfig, fit_model
from homeroom.model.bootstrap import bootstrap_intervals
from homeroom.model.encoding import FEATURES, TrainingSetError
from homeroom.model.ensemble import AttritionModel
from homeroom.model.isotonic import IsotonicCalibrator, fit_calibrator
from homeroom.model.scaling import NUMERIC_FEATURES
from homeroom.model.shapley import shapley_indices
from homeroom.plans import (
    attendance,
    evaluation,
    explanations,
    outcomes,
    profiles,
    report,
    serving,
    training,
)
from homeroom.plans.attendance_sql import EXACT_STUDENTS_SERVED
from homeroom.plans.features_sql import (
    SCORING_FEATURES,
    TRAINING_FEATURES,
    build_feature_ctes,
    scoring_features_sql,
)
from homeroom.plans.upkeep_sql import WEEKLY_SCORING_FEATURES
from homeroom.streaming.scores import stream_risk_scores
from tests.brute_force import (
    cox_gradient,
    pairwise_roc_auc,
    sigmoid,
    standardize,
    expected_tree_output,
)
from tests.comparing import run_sql

ID = "sa_scholar_id"
PROBABILITY_COLUMN = "attrition_probability"

# For tests that need the full model or labels with a learnable signal.
network_tables_only = pytest.mark.parametrize(
    "data_dir", ["network_dir"], indirect=True
)


def to_indexed_pandas(data, *keys):
    """Convert Spark or Arrow data to pandas with a sorted unique index; null keys become "-"."""
    pdf = data.toPandas() if hasattr(data, "toPandas") else data.to_pandas()
    keys = list(keys or [ID])
    pdf = pdf.fillna(dict.fromkeys(keys, "-"))
    return pdf.set_index(keys, verify_integrity=True).sort_index()


def encode(model, pdf):
    def encode_column(name):
        if name in model.codes.values:
            vocab = model.codes.values[name]
            return [
                vocab.index(value) if value in vocab else len(vocab)
                for value in pdf[name]
            ]
        return [-1 if value is None else value for value in pdf[name]]

    return np.array([encode_column(name) for name in FEATURES], dtype=float)


def staged_predictions(model, pdf):
    features = encode(model, pdf)
    return np.cumsum(
        [expected_tree_output(tree, features, range(11)) for tree in model.trees],
        axis=0,
    )


def level(probs):
    return np.searchsorted([0.2, 0.4, 0.6, 0.8], probs, side="left")


def log_loss(probs, labels):
    return -np.log(np.where(labels, probs, 1 - probs)).mean(axis=-1)


def assert_close(actual, expected):
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), 1e-9, 1e-12
    )


@pytest.fixture(scope="module", params=["network_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model_path(spark, data_dir, network_dir, fit, tmp_path_factory):
    """Return the path of the full model for typical tables, or a 10-round model for messy ones."""
    if data_dir == network_dir:
        return fit[0]
    path = str(tmp_path_factory.mktemp("model"))
    training.fit_boosted_trees(spark, data_dir, rounds=10, output=path)
    return path


@pytest.fixture(scope="module")
def model(spark, model_path):
    return AttritionModel.load(spark, model_path)


@pytest.fixture(scope="module")
def last_year(data_dir):
    return to_indexed_pandas(run_sql(TRAINING_FEATURES, data_dir))


@pytest.fixture(scope="module")
def students(data_dir, model):
    """Return the current students from the reference SQL, scored by tree traversal."""
    pdf = to_indexed_pandas(run_sql(SCORING_FEATURES, data_dir))
    probs = sigmoid(log_odds := staged_predictions(model, pdf)[-1])
    return pdf.assign(
        log_odds=log_odds,
        attrition_probability=probs,
        attrition_risk=np.array(RISK_BANDS)[level(probs)],
        flagged=probs > 0.5,
        school=pdf.school_name.fillna("-"),
    )


@pytest.fixture(scope="module")
def credits(model, students):
    shap_values = shapley_indices(model.trees, encode(model, students), 1)
    return pd.DataFrame(shap_values.T, students.index, FEATURES)


@pytest.fixture(scope="module")
def ranks(credits):
    return credits.abs().rank(axis=1, ascending=False, method="first")


@pytest.fixture(scope="module")
def run(spark, data_dir, model_path):
    return lambda job, *keys, **options: to_indexed_pandas(
        job(spark, data_dir, model_path=model_path, **options), *keys
    )


@pytest.fixture(scope="module")
def published(run):
    return run(report.attrition_report)


@network_tables_only
def test_fit_respects_tree_constraints_and_reduces_loss(fit, model, last_year):
    trees = fit[1].set_index("tree_no").sort_index()
    assert list(trees.index) == list(range(1, 101))
    assert set(trees.training_rows) == {len(last_year)}
    assert set(trees.training_leavers) == {last_year.attrited.sum()}
    assert (
        trees.leaf_count.between(2, 31).all() and trees.smallest_leaf_rows.min() >= 20
    )
    losses = log_loss(sigmoid(staged_predictions(model, last_year)), last_year.attrited)
    assert_close(trees.training_log_loss, losses)
    assert losses[-1] < log_loss(last_year.attrited.mean(), last_year.attrited)


def test_saved_leaf_row_counts_match_training_data(model, last_year):
    features = encode(model, last_year)
    for tree in model.trees:
        leaf_values = [leaf.value for leaf in tree.leaves() for _ in range(leaf.rows)]
        assert sorted(tree.predict(features)) == sorted(leaf_values)


@network_tables_only
def test_saved_model_scores_next_year_better_than_random(run, students):
    actual = run(training.score_with_saved_model)
    assert_close(
        actual, students[["log_odds", PROBABILITY_COLUMN, "flagged", "attrited"]]
    )
    assert pairwise_roc_auc(actual) > 0.6


def test_error_by_round(run, model, last_year, students):
    actual = run(training.error_by_round, "dataset", "round_no")
    for dataset, pdf in (("training", last_year), ("scoring", students)):
        probs, labels = sigmoid(staged_predictions(model, pdf)), pdf.attrited.values
        misclassified = (probs > 0.5) != labels
        counts = [[count] * len(model.trees) for count in (len(pdf), labels.sum())]
        metrics = [
            misclassified.sum(axis=1),
            misclassified.mean(axis=1),
            log_loss(probs, labels),
        ]
        assert_close(actual.loc[dataset].T, counts + metrics)


def test_report_contains_features_scores_bands_and_drivers(published, students, ranks):
    expected = students.assign(
        scholar_grade=students.scholar_grade.replace("0", "K"),
        commute=[COMMUTE_LABELS[band - 1] for band in students.commute],
        ds="2024-01-17",
        **{
            name: ranks.eq(rank).idxmax(axis=1)
            for rank, name in enumerate(DRIVER_COLUMNS, 1)
        },
    )
    pd.testing.assert_frame_equal(
        published, expected[list(report.REPORT_SCHEMA)[1:]], rtol=1e-12
    )


@network_tables_only
def test_dry_run_fits_same_model_and_writes_nothing(
    spark, data_dir, published, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "homeroom.sources.storage.shared_root", lambda spark: str(tmp_path)
    )
    report_df = report.daily_report(
        spark, data_dir, str(tmp_path), date(2024, 1, 17), True
    )
    assert report_df.dtypes == list(report.REPORT_SCHEMA.items())
    pd.testing.assert_frame_equal(
        to_indexed_pandas(report_df), published, check_exact=True
    )
    assert not list(tmp_path.iterdir())


def test_run_date_defaults_to_today(spark, small_dir, monkeypatch):
    def run_report_on(today):
        monkeypatch.setattr(report, "date", SimpleNamespace(today=lambda: today))
        return report.daily_report(spark, small_dir, return_df_no_writes=True)

    monkeypatch.setattr(
        report,
        "forecasts",
        partial(report.forecasts, settings=BoostingConfig(rounds=1)),
    )
    assert {row.ds for row in run_report_on(date(2024, 2, 14)).collect()} == {
        "2024-02-14"
    }
    with pytest.raises(TrainingSetError, match="empty"):
        run_report_on(date(2024, 1, 22))


def test_csv_export_round_trips(run, published):
    expected = published.drop(columns="ds").replace({"": None})
    pd.testing.assert_frame_equal(
        run(report.export_report_csv), expected, check_exact=True
    )


def test_final_streaming_scores_match_batch_scores(run, students):
    actual = run(stream_risk_scores, loads=5)
    pd.testing.assert_frame_equal(actual, students[actual.columns], rtol=1e-12)


def test_tree_attributions(run, students, credits, ranks):
    actual = run(explanations.tree_attributions, ID, "feature").unstack()
    assert_close(actual.attribution[list(FEATURES)], credits)
    assert_close(actual.driver_rank[list(FEATURES)], ranks)
    assert_close(actual.log_odds.mean(axis=1), students.log_odds)
    assert_close(
        actual.base_value.mean(axis=1) + credits.sum(axis=1), students.log_odds
    )


def test_global_feature_importance(run, credits):
    actual = run(explanations.global_feature_importance, "feature").loc[list(FEATURES)]
    mean_abs = credits.abs().mean()
    rank = mean_abs.rank(ascending=False, method="first")
    assert_close(
        actual.T,
        [credits.count(), credits.mean(), mean_abs, mean_abs / mean_abs.sum(), rank],
    )


def test_attribution_interactions(run, model, students):
    actual = run(explanations.attribution_interactions, "feature_a", "feature_b")
    mean_abs = pd.Series(
        np.abs(shapley_indices(model.trees, encode(model, students), 2)).mean(axis=1)
    )
    expected = [
        [len(students)] * 55,
        mean_abs,
        mean_abs.rank(ascending=False, method="first"),
    ]
    assert_close(actual.loc[list(combinations(FEATURES, 2))].T, expected)


def test_school_driver_mix(run, students, credits, ranks):
    actual = run(explanations.school_driver_mix, "school_name", "feature")
    metrics = [ranks > 0, ranks == 1, ranks <= 3, (ranks <= 3) & (credits > 0), credits]
    *counts, total = (
        pdf.groupby(students.school).sum().stack().sort_index() for pdf in metrics
    )
    assert_close(actual.T, [*counts, total / counts[0]])


def test_absence_partial_dependence(run, model, students):
    actual = run(
        explanations.absence_partial_dependence, "new_scholar", "absent_points"
    )
    assert list(actual.index) == list(product([False, True], range(0, 31, 2)))
    for (is_new, points), row in actual.iterrows():
        group = students[students.new_scholar == is_new]
        mean_prob = sigmoid(
            staged_predictions(model, group.assign(absent_percent=points / 100))[-1]
        ).mean()
        assert_close(
            row, [len(group), mean_prob, mean_prob - group[PROBABILITY_COLUMN].mean()]
        )


def test_school_watchlist(run, published):
    actual = run(report.school_watchlist)
    ranked = published.sort_values([PROBABILITY_COLUMN, ID], ascending=[False, True])
    by_school = ranked.groupby("school_name", dropna=False).ds
    school_sizes = by_school.transform("size")
    expected = ranked.assign(
        risk_rank=by_school.cumcount() + 1, school_students=school_sizes
    )
    expected = expected[expected.risk_rank <= 25].sort_index()
    assert len(expected) < len(published)
    pd.testing.assert_frame_equal(actual, expected[actual.columns], check_dtype=False)


def test_risk_rollup(run, students):
    actual = run(report.risk_rollup, "scope", "school_name", "scholar_grade")
    pdf = students.assign(one=1, stay=1 - students[PROBABILITY_COLUMN]).replace(
        {"scholar_grade": {"0": "K"}}
    )
    scopes = {
        "network": "one",
        "school": "school",
        "school_grade": ["school", "scholar_grade"],
    }
    for scope, keys in scopes.items():
        assert_close(
            actual.loc[scope],
            pdf.groupby(keys)[["one", PROBABILITY_COLUMN, "stay", "flagged"]].sum(),
        )


def test_risk_band_calibration(run, students):
    actual = run(evaluation.risk_band_calibration, "attrition_risk")
    assert set(actual.index) == set(RISK_BANDS)
    for band, row in actual.iterrows():
        group = students[students.attrition_risk == band]
        band_stats = [
            len(group),
            group.attrited.sum(),
            group[PROBABILITY_COLUMN].mean(),
            group.attrited.mean(),
        ]
        assert_close(row, [*band_stats, len(students), students.attrited.sum()])


def test_outreach_gains(run, configured, students):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual = run(evaluation.outreach_gains, "top_percent")
    ranked = students.sort_values([PROBABILITY_COLUMN, ID], ascending=[False, True])
    leavers = students.attrited.sum()
    assert list(actual.index) == list(range(1, 101))
    for percent, row in actual.iterrows():
        top = ranked.head(-(-len(students) * percent // 100))
        true_positives = top.attrited.sum()
        rates = [true_positives / leavers, true_positives / len(top)]
        assert_close(
            row,
            [len(top), true_positives, leavers, top[PROBABILITY_COLUMN].min(), *rates],
        )


def test_subgroup_error_audit(run, students):
    actual = run(evaluation.subgroup_error_audit, "attribute", "group_value")
    assert actual.students.sum() == 4 * len(students)
    for (attribute, value), row in actual.iterrows():
        group_values = students[attribute].map(
            {True: "true", False: "false", None: "unknown"}
        )
        group = students[group_values == value]
        labels, flagged = group.attrited, group.flagged
        rates = [
            group[PROBABILITY_COLUMN].mean(),
            flagged[labels].mean(),
            flagged[~labels].mean(),
        ]
        assert_close(row, [len(group), labels.sum(), flagged.sum(), *rates])


def test_bootstrap_intervals_contain_per_school_point_estimates(
    run, configured, students
):
    single_partition_result = run(
        evaluation.bootstrap_backtest_intervals, "school_name"
    )
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    actual = run(evaluation.bootstrap_backtest_intervals, "school_name")
    pd.testing.assert_frame_equal(actual, single_partition_result, check_exact=True)
    expected = [
        [
            len(pdf),
            pdf.attrited.sum(),
            pairwise_roc_auc(pdf),
            (pdf.flagged != pdf.attrited).mean(),
        ]
        for _, pdf in students.groupby("school")
    ]
    assert_close(actual[["students", "leavers", "roc_auc", "binary_error"]], expected)
    for metric in ("roc_auc", "binary_error"):
        non_null = actual.dropna(subset=metric)
        assert (
            non_null[metric]
            .between(non_null[f"{metric}_low"], non_null[f"{metric}_high"])
            .all()
        )


@network_tables_only
def test_bootstrap_intervals_match_resampling_with_replacement(spark, students):
    pdf = students.reset_index()[
        [ID, PROBABILITY_COLUMN, "attrited", "flagged"]
    ].assign(group="all")
    scores_df = spark.createDataFrame(pdf)
    actual = bootstrap_intervals(
        scores_df, "group", 1000, confidence=0.9, seed=0
    ).first()
    samples = [
        pdf.sample(frac=1, replace=True, random_state=seed) for seed in range(1000)
    ]
    auc_ci = np.quantile([pairwise_roc_auc(sample) for sample in samples], [0.05, 0.95])
    error_ci = np.quantile(
        [(sample.flagged != sample.attrited).mean() for sample in samples], [0.05, 0.95]
    )
    assert [actual.roc_auc_low, actual.roc_auc_high] == pytest.approx(auc_ci, abs=0.01)
    assert [actual.binary_error_low, actual.binary_error_high] == pytest.approx(
        error_ci, abs=0.005
    )


@network_tables_only
def test_backtest_metrics(spark, configured, data_dir, last_year, students):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual = to_indexed_pandas(evaluation.backtest_metrics(spark, data_dir), "run_date")
    labels = students.attrited
    flagged = students.flagged
    counts = [
        len(last_year),
        len(labels),
        labels.sum(),
        flagged[labels].sum(),
        flagged[~labels].sum(),
    ]
    metrics = [
        (flagged != labels).mean(),
        pairwise_roc_auc(students),
        ((students[PROBABILITY_COLUMN] - labels) ** 2).mean(),
    ]
    assert_close(actual.loc[date(2024, 1, 17)], counts + metrics)
    run_dates = "['2023-10-18', '2024-01-17', '2024-04-17']"
    cohorts = (
        run_sql(scoring_features_sql(run_dates), data_dir)
        .to_pandas()
        .groupby("run_date")
    )
    assert_close(actual[["students", "leavers"]], cohorts.attrited.agg(["size", "sum"]))
    assert (actual.roc_auc > 0.55).all()


@network_tables_only
def test_risk_band_changes(spark, data_dir, students):
    actual = to_indexed_pandas(report.risk_band_changes(spark, data_dir))
    earlier = to_indexed_pandas(
        run_sql(scoring_features_sql("['2023-12-13']"), data_dir)
    )
    assert set(actual.presence) == {"both", "joined", "gone"}
    assert list(actual.index[actual.presence != "joined"]) == list(earlier.index)
    departed = actual[actual.presence == "gone"]
    retained = actual[actual.presence == "both"]
    later = actual.drop(departed.index)
    assert_close(later.later_probability, students[PROBABILITY_COLUMN])
    assert list(later.later_risk) == list(students.attrition_risk)
    assert list(later.school_name) == list(students.school_name)
    assert list(departed.school_name) == list(earlier.school_name[departed.index])
    assert_close(
        retained.band_change,
        level(retained.later_probability) - level(retained.earlier_probability),
    )
    assert actual.band_change.count() == len(retained)

    ctes = build_feature_ctes(
        "SELECT '2022-2023' AS school_year, DATE '2022-12-13' AS as_of"
    )
    earlier_model = fit_model(
        spark.createDataFrame(run_sql(f"{ctes} FROM features", data_dir))
    )
    assert_close(
        actual.earlier_probability.dropna(),
        sigmoid(staged_predictions(earlier_model, earlier)[-1]),
    )


def test_warning_lead_times(run, data_dir, model):
    actual = run(evaluation.warning_lead_times, ID, "attrition_risk")
    weekly = (
        run_sql(WEEKLY_SCORING_FEATURES, data_dir).to_pandas().sort_values("run_date")
    )
    weekly = weekly[weekly.attrited].query("run_date < last_sa_day")
    weekly = weekly.assign(chance=sigmoid(staged_predictions(model, weekly)[-1]))
    assert len(actual) == 5 * weekly[ID].nunique() > 0
    for (student_id, band), row in actual.iterrows():
        history = weekly[weekly[ID] == student_id]
        at_or_above_band = history[level(history.chance) >= RISK_BANDS.index(band)]
        assert list(row[:3]) == [
            history.last_sa_day.iloc[0],
            len(history),
            len(at_or_above_band),
        ]
        if at_or_above_band.empty:
            assert row[3:].isna().all()
        else:
            first = at_or_above_band.iloc[0]
            lead_weeks = (first.last_sa_day - first.run_date).days // 7
            assert list(row[3:]) == [
                first.run_date,
                pytest.approx(first.chance),
                lead_weeks,
            ]


def test_recalibration_fits_on_out_of_fold_scores(
    spark, data_dir, last_year, students, tmp_path
):
    quick_fit = partial(fit_model, settings=BoostingConfig(rounds=4))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(serving, "fit_model", quick_fit)
        actual = to_indexed_pandas(
            serving.recalibrate_risk_scores(spark, data_dir, output=str(tmp_path))
        )
    train_df = spark.createDataFrame(run_sql(TRAINING_FEATURES, data_dir))
    oof_scores = last_year[["attrited"]].assign(attrition_probability=0.0)
    for fold, holdout in last_year.groupby(last_year.index % 3):
        model = quick_fit(train_df.where(~col(ID).isin(holdout.index.tolist())))
        oof_scores.loc[last_year.index % 3 == fold, PROBABILITY_COLUMN] = sigmoid(
            staged_predictions(model, holdout)[-1]
        )
    expected = fit_calibrator(spark.createDataFrame(oof_scores))
    saved = IsotonicCalibrator.load(spark, f"{tmp_path}/correction")
    assert_close([saved.probabilities, saved.corrected], [*vars(expected).values()])

    probs = sigmoid(
        staged_predictions(AttritionModel.load(spark, f"{tmp_path}/model"), students)[
            -1
        ]
    )
    calibrated = np.interp(probs, saved.probabilities, saved.corrected)
    assert_close(
        actual.drop(columns="calibrated_risk").T, [probs, calibrated, students.attrited]
    )
    assert (
        actual.calibrated_risk
        == np.take(RISK_BANDS, level(actual.calibrated_probability))
    ).all()


def test_models_meet_auc_thresholds_on_large_network(spark, large_dir, tmp_path):
    actual = to_indexed_pandas(
        serving.recalibrate_risk_scores(spark, large_dir, output=str(tmp_path))
    )
    assert AttritionModel.load(spark, f"{tmp_path}/model").training_rows >= 5000
    assert pairwise_roc_auc(actual) > 0.65
    assert (
        pairwise_roc_auc(
            actual.assign(attrition_probability=actual.calibrated_probability)
        )
        > 0.6
    )
    assert (
        pairwise_roc_auc(
            to_indexed_pandas(training.logistic_baseline(spark, large_dir))
        )
        > 0.6
    )


def test_tuning_searches_default_parameter_grid(spark, small_dir, monkeypatch):
    configs = []

    def quick_fit(train_df, settings):
        configs.append(settings)
        model = fit_model(train_df, replace(settings, rounds=1))
        return replace(model, trees=model.trees * settings.rounds)

    for module in ("model.forecast", "plans.training"):
        monkeypatch.setattr(f"homeroom.{module}.fit_model", quick_fit)
    actual = to_indexed_pandas(
        training.tune_boosted_trees(spark, small_dir), "max_leaves", "rounds"
    )
    assert (
        list(actual.index) == list(product((8, 31), (25, 50, 100)))
        and actual.chosen.sum() == 1
    )
    assert len(configs) == 7 and set(configs[:6]) == {
        BoostingConfig(max_leaves=8),
        BoostingConfig(),
    }


def test_tuning_matches_manual_cross_validation(spark, data_dir, last_year, tmp_path):
    options = {"max_leaves": (2, 8), "rounds": (2, 5), "output": str(tmp_path)}
    actual = training.tune_boosted_trees(spark, data_dir, **options)
    actual = to_indexed_pandas(actual, "max_leaves", "rounds")
    train_df = spark.createDataFrame(run_sql(TRAINING_FEATURES, data_dir))
    probs = np.zeros(len(last_year))
    for fold in range(3):
        holdout_mask = last_year.index % 3 == fold
        fold_train_df = train_df.where(
            col(ID).isin(last_year.index[~holdout_mask].tolist())
        )
        model = fit_model(fold_train_df, BoostingConfig(rounds=2, max_leaves=8))
        probs[holdout_mask] = sigmoid(
            staged_predictions(model, last_year[holdout_mask])[-1]
        )
    labels = last_year.attrited
    misclassified = (probs > 0.5) != labels
    expected = [
        len(labels),
        labels.sum(),
        misclassified.sum(),
        misclassified.mean(),
        log_loss(probs, labels),
    ]
    assert_close(actual.drop(columns="chosen").loc[8, 2], expected)

    best_params = actual.sort_values(
        ["errors", "log_loss", "max_leaves", "rounds"]
    ).index[0]
    saved = AttritionModel.load(spark, str(tmp_path))
    assert len(actual) == 4 and list(actual.index[actual.chosen]) == [best_params]
    assert saved == fit_model(
        train_df,
        BoostingConfig(max_leaves=int(best_params[0]), rounds=int(best_params[1])),
    )


def test_logistic_baseline_matches_newtons_method(
    spark, data_dir, last_year, students, tmp_path
):
    actual = to_indexed_pandas(
        training.logistic_baseline(spark, data_dir, output=str(tmp_path))
    )
    columns = list(NUMERIC_FEATURES)
    x_train, x_score = (
        np.c_[standardize(pdf[columns], last_year[columns]), np.ones(len(pdf))]
        for pdf in (last_year, students)
    )
    weights = np.zeros(10)
    ridge = np.diag([0.01 * len(x_train)] * 9 + [0])
    for _ in range(20):
        probs = sigmoid(x_train @ weights)
        gradient = (probs - last_year.attrited.values) @ x_train + ridge @ weights
        weights -= np.linalg.solve(
            x_train.T * probs * (1 - probs) @ x_train + ridge, gradient
        )
    np.testing.assert_allclose(
        actual[PROBABILITY_COLUMN], sigmoid(x_score @ weights), atol=1e-7, rtol=0
    )
    saved_weights = to_indexed_pandas(
        spark.read.parquet(str(tmp_path)), "feature"
    ).weight[[*columns, "intercept"]]
    np.testing.assert_allclose(saved_weights, weights, atol=1e-7, rtol=0)


def test_hazard_model_converges_to_zero_gradient(spark, data_dir, last_year):
    actual = to_indexed_pandas(
        outcomes.withdrawal_hazard_model(spark, data_dir), "feature"
    )
    end_dates = last_year.last_sa_day.where(last_year.attrited, last_year.end_date)
    durations = [(day - date(2023, 1, 17)).days for day in end_dates]
    pdf = last_year.assign(days=durations).query("days >= 1")
    columns = list(NUMERIC_FEATURES)
    features = standardize(pdf[columns], pdf[columns])
    weights = np.log(actual.hazard_ratio[columns])
    gradient = cox_gradient(
        features, pdf.days.values, pdf.attrited.values, weights.values
    )
    assert np.abs(gradient).max() < 1e-10
    assert set(zip(actual.students, actual.leavers)) == {(len(pdf), pdf.attrited.sum())}


def test_hazard_ratios_are_one_without_leavers(spark, empty_dir):
    actual = outcomes.withdrawal_hazard_model(spark, empty_dir).collect()
    assert actual == [(name, 1.0, 0, 0) for name in NUMERIC_FEATURES]


def test_kmeans_segments_converge_and_are_deterministic(
    spark, data_dir, configured, students
):
    actual = to_indexed_pandas(profiles.attendance_segments(spark, data_dir))
    columns = list(profiles.BEHAVIOUR_FEATURES)
    assert_close(actual[columns], students[columns])
    segment_stats = actual.reset_index().groupby("segment")[ID].agg(["size", "min"])
    largest_first = segment_stats.sort_values(["size", "min"], ascending=[False, True])
    assert list(largest_first.index) == [1, 2, 3, 4, 5]
    points = standardize(actual[columns], actual[columns])
    centroids = pd.DataFrame(points).groupby(actual.segment.values).mean().values
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=0.01)
    assigned_centroid_distances = distances[range(len(actual)), actual.segment - 1]
    np.testing.assert_allclose(actual.distance, assigned_centroid_distances, atol=0.01)

    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_close(
        to_indexed_pandas(profiles.attendance_segments(spark, data_dir)), actual
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, students):
    actual = profiles.approx_feature_quantiles(spark, data_dir)
    actual = to_indexed_pandas(actual, "school_name", "feature", "percentile")
    assert len(actual) == students.school.nunique() * 4 * 6
    for (school, feature, percentile), (count, value) in actual.iterrows():
        values = np.sort(students[feature][students.school == school])
        value_ranks = np.flatnonzero(values == value) + 1
        assert count == len(values)
        assert np.abs(value_ranks - count * percentile / 100).min() <= 0.01 * count + 1


@pytest.mark.parametrize("folder", ["network_dir", "messy_dir", "empty_dir"])
def test_approx_students_served_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    keys = ["scope", "school_name", "month_start"]
    actual = to_indexed_pandas(
        attendance.approx_students_served(spark, data_dir), *keys
    )
    exact = to_indexed_pandas(run_sql(EXACT_STUDENTS_SERVED, data_dir), *keys)
    assert actual.attended_rows.to_dict() == exact.attended_rows.to_dict()
    for group, count in exact.students.items():
        assert abs(actual.approx_students[group] - count) <= max(2, 0.05 * count)


@pytest.mark.parametrize(
    "job, rows",
    [
        (report.attrition_report, 0),
        (report.export_report_csv, 0),
        (report.school_watchlist, 0),
        (report.risk_rollup, 0),
        (explanations.global_feature_importance, 0),
        (explanations.attribution_interactions, 0),
        (explanations.absence_partial_dependence, 0),
        (evaluation.outreach_gains, 0),
        (evaluation.bootstrap_backtest_intervals, 0),
        (evaluation.risk_band_calibration, 5),
        (training.error_by_round, 0),
        (stream_risk_scores, 0),
    ],
)
def test_jobs_handle_empty_input(spark, empty_dir, fit, job, rows):
    assert len(job(spark, empty_dir, model_path=fit[0]).collect()) == rows
