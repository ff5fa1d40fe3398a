"""Test the four model types on synthetic data against closed forms and optimality conditions."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql.functions import col, lit, xxhash64

from homeroom.model.boosting import BoostingConfig, CachedBlocks, fit_model
from homeroom.model.clusters import with_cluster
from homeroom.model.encoding import (
    FEATURES,
    CategoryCodes,
    TrainingSetError,
    encode,
    inputs,
)
from homeroom.model.ensemble import AttritionModel
from homeroom.model.hazard import fit_cox
from homeroom.model.isotonic import fit_calibrator
from homeroom.model.logistic import fit_logistic
from homeroom.model.metrics import errors_by_round, compute_classification_metrics
from homeroom.model.scaling import NUMERIC_FEATURES
from homeroom.model.trees import Node
from tests.brute_force import brute_force_shapley, cox_gradient, sigmoid, standardize

FAST_BOOSTING = BoostingConfig(rounds=6)


def make_cohort(count, seed=0, base=-2.0):
    """Generate students, with higher attrition if absent, new with a long commute, or at school B."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "sa_scholar_id": np.arange(count) - count // 2,
            "new_scholar": rng.random(count) < 0.3,
            "scholar_grade": rng.choice(["0", "2", "10"], count),
            "gender_female": rng.random(count) < 0.5,
            "ell_status": rng.choice([True, False, None], count),
            "sped_status": False,
            "tardy_percent": rng.random(count).round(4),
            "absent_percent": (rng.random(count) * 0.3).round(4),
            "total_rep": rng.poisson(1, count),
            "total_sus": rng.poisson(0.2, count),
            "commute": rng.integers(1, 8, count),
            "school_name": rng.choice(["A", "B", "C"], count, p=[0.6, 0.2, 0.2]),
        }
    )
    feature_effects = 6 * pdf.absent_percent + 1.5 * (pdf.school_name == "B")
    feature_effects += 1.5 * (pdf.new_scholar & (pdf.commute > 4))
    return pdf.assign(attrited=rng.random(count) < sigmoid(base + feature_effects))


def to_feature_matrix(codes, df):
    return codes.matrix(df.select(inputs()).toArrow()[0].combine_chunks())


@pytest.fixture(scope="module")
def training(spark):
    return spark.createDataFrame(make_cohort(4000))


@pytest.fixture(scope="module")
def quick_model(training):
    return fit_model(training, FAST_BOOSTING)


class TestBoosting:
    def test_generalizes_to_unseen_students(self, spark, quick_model):
        scored_df = quick_model.score(spark.createDataFrame(make_cohort(3000, seed=1)))
        assert compute_classification_metrics(scored_df, []).first().roc_auc > 0.68

    def test_shorter_fit_on_repartitioned_data_matches_first_trees(
        self, training, quick_model
    ):
        shuffled_df = training.repartition(5, "commute").sortWithinPartitions(
            "tardy_percent"
        )
        assert (
            fit_model(shuffled_df, BoostingConfig(rounds=3)).trees
            == quick_model.trees[:3]
        )

    def test_large_fit_is_invariant_to_ids_and_partitioning(self, spark):
        train_df = spark.createDataFrame(make_cohort(200_000))
        rekeyed_df = train_df.withColumn("sa_scholar_id", xxhash64("sa_scholar_id"))
        config = BoostingConfig(rounds=3)
        rekeyed_model = fit_model(rekeyed_df.repartition(5, "sa_scholar_id"), config)
        assert rekeyed_model == fit_model(train_df, config)

    def test_fit_is_unaffected_by_cache_eviction(self, spark, training, monkeypatch):
        config = BoostingConfig(rounds=5, max_leaves=4)
        original_histograms = CachedBlocks.histograms
        expected = fit_model(training, config)

        def evict_and_compute_histograms(blocks, tree, leaves):
            block_manager = (
                spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
            )
            for rdd in blocks._cached:
                block_manager.removeRdd(rdd.id(), True)
            return original_histograms(blocks, tree, leaves)

        monkeypatch.setattr("homeroom.model.boosting.ROUNDS_PER_CHECKPOINT", 2)
        monkeypatch.setattr(CachedBlocks, "histograms", evict_and_compute_histograms)
        assert fit_model(training, config) == expected

    @pytest.mark.parametrize("per_task, sums", [(3, 2), (100, 1)])
    def test_many_blocks_are_aggregated_on_executors(
        self, training, monkeypatch, per_task, sums
    ):
        config = BoostingConfig(rounds=2, max_leaves=4)
        original_collect = RDD.collect
        collected = []
        two_block_model = fit_model(training, config)

        def spy_collect(rdd):
            collected.append(original_collect(rdd))
            return collected[-1]

        monkeypatch.setattr("homeroom.model.boosting.MAX_BLOCK_ROWS", 400)
        monkeypatch.setattr("homeroom.model.boosting.PARTS_PER_TASK", per_task)
        monkeypatch.setattr(RDD, "collect", spy_collect)
        assert fit_model(training, config) == two_block_model
        assert {len(partial_sums) for partial_sums in collected} == {sums}

    def test_two_block_fit_uses_one_stage_per_pass(self, spark, monkeypatch):
        original_collect, lineages = RDD.collect, []

        def spy_collect(rdd):
            lineages.append((rdd.getNumPartitions(), rdd.prev.is_cached))
            return original_collect(rdd)

        monkeypatch.setattr(RDD, "collect", spy_collect)
        fit_model(
            spark.createDataFrame(make_cohort(100_000)),
            BoostingConfig(rounds=1, max_leaves=4),
        )
        assert lineages == [(2, True), (2, True)]

    def test_distinguishes_more_than_256_schools(self, spark):
        school_ids = np.arange(6000) % 300
        names = [f"school {school_id:03d}" for school_id in school_ids]
        pdf = make_cohort(6000).assign(school_name=names, attrited=school_ids == 290)
        model = fit_model(
            spark.createDataFrame(pdf), BoostingConfig(rounds=1, max_leaves=2)
        )
        assert model.trees[0].left_codes == [290]

    def test_first_tree_is_scaled_by_learning_rate(self, training):
        low_lr_tree, high_lr_tree = (
            fit_model(training, BoostingConfig(1, rate)).trees[0] for rate in (0.1, 0.9)
        )
        leaf_ranges = [
            np.ptp([leaf.value for leaf in tree.leaves()])
            for tree in (low_lr_tree, high_lr_tree)
        ]
        assert leaf_ranges[0] > 0 and leaf_ranges[1] == pytest.approx(
            9 * leaf_ranges[0]
        )

    def test_leaf_values_are_newton_steps_from_previous_trees(
        self, training, quick_model
    ):
        features = to_feature_matrix(quick_model.codes, training)
        labels = make_cohort(4000).attrited.to_numpy()
        base_log_odds = np.log(labels.mean() / (1 - labels.mean()))
        log_odds = np.full(4000, base_log_odds)
        for tree in [
            quick_model.trees[0].shifted(-base_log_odds),
            *quick_model.trees[1:],
        ]:
            probs = sigmoid(log_odds)
            for leaf, leaf_rows in tree.route(features):
                step = (labels - probs)[leaf_rows].sum() / (probs * (1 - probs))[
                    leaf_rows
                ].sum()
                assert leaf.value == pytest.approx(0.1 * np.clip(step, -2, 2), abs=1e-7)
            log_odds += tree.predict(features)

    def test_split_maximizes_gain_over_all_thresholds(self, spark):
        pdf = make_cohort(250, base=-1.0).assign(school_name="A", scholar_grade="2")
        train_df = spark.createDataFrame(pdf)
        model = fit_model(train_df, BoostingConfig(rounds=1, max_leaves=2))
        features = to_feature_matrix(model.codes, train_df)
        residuals = pdf.attrited - pdf.attrited.mean()

        def compute_gain(left_mask):
            return (
                residuals[left_mask].sum() ** 2 / left_mask.sum() / (~left_mask).sum()
            )

        left_masks = [
            values <= threshold for values in features for threshold in values
        ]
        best_gain = max(
            compute_gain(mask) for mask in left_masks if 20 <= mask.sum() <= 230
        )
        root = model.trees[0]
        assert compute_gain(root.goes_left(features[root.feature])) == pytest.approx(
            best_gain
        )

    def test_trees_stop_growing_at_max_leaves(self, training):
        for tree in fit_model(training, BoostingConfig(rounds=3, max_leaves=5)).trees:
            leaf_sizes = [leaf.rows for leaf in tree.leaves()]
            assert (
                len(leaf_sizes) == 5
                and min(leaf_sizes) >= 20
                and sum(leaf_sizes) == 4000
            )

    def test_outperforms_base_rate_on_imbalanced_data(self, spark):
        pdf = make_cohort(6000, base=-7.5)
        base_rate = pdf.attrited.mean()
        train_df = spark.createDataFrame(pdf)
        last_round = (
            errors_by_round(fit_model(train_df, FAST_BOOSTING), train_df)
            .where("round_no = 6")
            .first()
        )
        assert 0 < base_rate < 0.01
        assert last_round.log_loss < -base_rate * np.log(base_rate) - (
            1 - base_rate
        ) * np.log(1 - base_rate)

    def test_predicts_base_rate_with_too_few_rows_to_split(self, spark):
        pdf = make_cohort(3).assign(
            school_name=["A", "B", "C"], attrited=[True, False, False]
        )
        train_df = spark.createDataFrame(pdf)
        model = fit_model(train_df, FAST_BOOSTING)
        actual = (
            model.score(train_df)
            .select("attrition_probability", model.attributions())
            .first()
        )
        assert actual[0] == pytest.approx(1 / 3) and actual[1] == [0.0] * 11

    @pytest.mark.parametrize(
        "category, middle", [("school_name", "B"), ("scholar_grade", "10")]
    )
    def test_single_split_can_isolate_middle_category(self, spark, category, middle):
        pdf = make_cohort(300)
        train_df = spark.createDataFrame(pdf.assign(attrited=pdf[category] == middle))
        model = fit_model(train_df, BoostingConfig(rounds=1, max_leaves=2))
        assert (
            compute_classification_metrics(model.score(train_df), []).first().roc_auc
            == 1
        )

    def test_unseen_school_follows_majority_branch(self, spark):
        pdf = make_cohort(300)
        for risky_school in ("A", "B"):
            train_df = spark.createDataFrame(
                pdf.assign(attrited=pdf.school_name == risky_school)
            )
            model = fit_model(train_df, BoostingConfig(rounds=2, max_leaves=2))
            scoring_df = spark.createDataFrame(
                make_cohort(3).assign(school_name=["A", "New", None])
            )
            assert len({row.log_odds for row in model.score(scoring_df).collect()}) == 1

    def test_attributions_match_brute_force_shapley(self, training, quick_model):
        df = training.sparkSession.createDataFrame(make_cohort(20))
        actual = [
            shap_values
            for (shap_values,) in df.select(quick_model.attributions()).collect()
        ]
        expected = brute_force_shapley(
            quick_model.trees, to_feature_matrix(quick_model.codes, df), 1
        )
        np.testing.assert_allclose(np.transpose(actual), expected, atol=1e-10)

    @pytest.mark.parametrize(
        "log_odds, attrited, loss",
        [(0.0, True, np.log(2)), (1e3, True, 0.0), (1e3, False, 1e3)],
    )
    def test_log_loss_does_not_overflow(
        self, training, quick_model, log_odds, attrited, loss
    ):
        model = replace(quick_model, trees=[Node(log_odds, 1)])
        student_df = training.limit(1).withColumn("attrited", lit(attrited))
        assert errors_by_round(model, student_df).first().log_loss == loss

    def test_save_load_round_trip(self, spark, quick_model, tmp_path):
        quick_model.save(spark, str(tmp_path))
        assert AttritionModel.load(spark, str(tmp_path)) == quick_model


def test_category_codes_use_code_point_order_and_training_data_only(spark):
    names = ["b", "B", None, "\U0001f3eb", "Ａ"]
    train_df = spark.createDataFrame(make_cohort(5).assign(school_name=names))
    scoring_df = spark.createDataFrame(
        make_cohort(6).assign(school_name=[*names, "unseen"])
    )
    encoded = (
        encode(scoring_df, train_df)
        .orderBy("sa_scholar_id")
        .select(*FEATURES)
        .collect()
    )
    assert [row.school_name for row in encoded] == [1, 0, 4, 3, 2, 4]
    assert np.array_equal(
        to_feature_matrix(CategoryCodes.learn(train_df), scoring_df).T, encoded
    )


def test_encodes_high_cardinality_school_names(spark):
    names = [f"school {school_id:05d}" for school_id in range(60_000)]
    df = spark.createDataFrame(make_cohort(60_000).assign(school_name=names))
    assert encode(df, df).where("school_name = sa_scholar_id + 30000").count() == 60_000


def test_isotonic_calibrator_matches_max_min_formula_across_partitions(
    spark, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(0)
    probs = rng.integers(5, 60, 600) / 64
    scored_pdf = pd.DataFrame(
        {"attrition_probability": probs, "attrited": rng.random(600) < probs}
    )
    calibrator = fit_calibrator(spark.createDataFrame(scored_pdf))
    points = np.unique(probs)

    def attrition_rate(low, high):
        return scored_pdf.attrited.values[(low <= probs) & (probs <= high)].mean()

    expected = [
        max(
            min(attrition_rate(low, high) for high in points[i:])
            for low in points[: i + 1]
        )
        for i in range(len(points))
    ]
    actual = spark.range(129).select(calibrator.apply(col("id") / 128)).toArrow()[0]
    np.testing.assert_allclose(
        actual, np.interp(np.arange(129) / 128, points, expected), atol=1e-12
    )


@pytest.mark.parametrize("fit", [fit_model, fit_logistic])
@pytest.mark.parametrize(
    "kept, message",
    [("false", "empty"), ("attrited", "one class"), ("not attrited", "one class")],
)
def test_fit_rejects_empty_or_single_class_training_set(training, fit, kept, message):
    with pytest.raises(TrainingSetError, match=message):
        fit(training.where(kept))


def test_logistic_fit_converges_to_zero_gradient(training):
    model = fit_logistic(training)
    pdf = make_cohort(4000)
    features = standardize(pdf[list(NUMERIC_FEATURES)], pdf[list(NUMERIC_FEATURES)])
    residuals = (
        sigmoid(model.intercept + features @ model.weights) - pdf.attrited.to_numpy()
    )
    gradient = residuals @ features / len(pdf) + 0.01 * np.array(model.weights)
    assert np.abs([residuals.mean(), *gradient]).max() < 1e-8


def test_cox_fit_converges_with_ties_and_an_outlier(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 3)) * [1, 1, 0]
    duration = np.minimum(
        rng.geometric(sigmoid(features[:, 0] - 3)), rng.choice([8, 12], 400)
    )
    attrited = (duration < 8) | (rng.random(400) < 0.1)
    features[0, 1], duration[0], attrited[0] = 300, 1, True
    rows = zip(duration.tolist(), attrited.tolist(), features.tolist())
    survival_df = spark.createDataFrame(rows, ["duration", "attrited", "inputs"])
    weights = fit_cox(survival_df.coalesce(2), width=3)
    assert np.abs(cox_gradient(features, duration, attrited, weights)).max() < 1e-8
    assert weights[0] > 0.5 and weights[2] == 0


@pytest.mark.parametrize("distinct", [0, 1, 4, 5, 6])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    points = [(float(10**i), 1.0) for i in range(distinct) for _ in range(3**i)]
    df = spark.createDataFrame(points, "x double, constant double")
    clustered = with_cluster(df, ["x", "constant"], 5).collect()
    assert len(clustered) == len(points)
    assert len({row.cluster for row in clustered}) == min(distinct, 5)
