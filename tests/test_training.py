"""Tests for training. Logic is tested with a few trees, and model quality with the default settings."""

import math
import random
import statistics
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import coalesce, corr, lit, transform

from keepline.errors import InvalidInputError
from keepline.functions.rules import rule_probability
from keepline.model import boosting, trees
from keepline.model.boosting import MISSING, TrainingSettings, to_node_table
from keepline.model.churn_model import CONTRIBUTIONS_COLUMN, ChurnModel, assemble_inputs
from keepline.model.training import Experiment
from keepline.operators.requests import build_responses
from keepline.plans.metrics import load_metrics
from keepline.plans.study import run_retention_study
from keepline.plans.train import run_training
from keepline.queries import tables, training
from keepline.queries.features_sql import VALIDATE_REQUESTS
from keepline.queries.scoring import rule_score
from keepline.schema import (
    KEY,
    LABEL,
    PROBABILITY,
    REQUEST,
    SATISFACTION,
    SATISFACTION_FLAG,
)
from keepline.session import run_concurrently
from keepline.sources.storage import resolve_input_path
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import csv_line, export_lines, frame, make_subscriber, write_tables

FEW_TREES = TrainingSettings(trees=3, max_depth=3)


def pairwise_auc(pdf, score_col):
    positive_scores, negative_scores = (
        pdf[score_col][pdf[LABEL] == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_node_table_predictions_match_mllib_including_at_split_thresholds(spark):
    rng = random.Random(10)
    rows = []
    for _ in range(400):
        a = rng.choice([None, rng.gauss(0, 9)])
        b = rng.choice([-1, 1])
        c = rng.choice([-3, -1, 5])
        rows.append(
            {
                "inputs": [a, b, c],
                "label": float(rng.random() < 0.2 + 0.3 * (a is None) + 0.3 * (b > 0)),
            }
        )

    def build_features_df(rows):
        vectors = array_to_vector(
            transform("inputs", lambda value: coalesce(value, lit(MISSING)))
        )
        return frame(spark, rows, {"inputs": "doubles", "label": "double"}).withColumn(
            "features", vectors
        )

    gbt_model = GBTClassifier(maxIter=4, maxDepth=4, stepSize=0.3).fit(
        build_features_df(rows).coalesce(1)
    )
    nodes_df = to_node_table(spark, gbt_model, "abc")
    nodes_by_id = {node.node_id: node for node in nodes_df.collect()}
    split_nodes = [node for node in nodes_by_id.values() if not node.is_leaf]
    for node in split_nodes:
        assert (
            nodes_by_id[node.yes_id].node_depth
            == nodes_by_id[node.no_id].node_depth
            == node.node_depth + 1
        )
        assert nodes_by_id[node.yes_id].cover + nodes_by_id[
            node.no_id
        ].cover == pytest.approx(node.cover)
        for boundary in (node.threshold, math.nextafter(node.threshold, -math.inf)):
            for row in rng.sample(rows[:400], 10):
                rows.append(
                    {
                        "inputs": [
                            boundary if name == node.feature else x
                            for name, x in zip("abc", row["inputs"])
                        ]
                    }
                )
    probability_col = trees.probability(
        trees.margin(trees.read_ensemble(nodes_df, "abc"), "inputs")
    )
    predictions = np.array(
        gbt_model.transform(build_features_df(rows))
        .select(probability_col, vector_to_array("probability")[1])
        .collect()
    )
    assert {node.feature for node in split_nodes} == set("abc")
    np.testing.assert_allclose(predictions[:, 0], predictions[:, 1], rtol=1e-12)


class TestEdgeCaseData:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, awkward_tables):
        query_names = "train_churn_model cross_validated_auc boosting_progress trained_feature_importance reload_and_score"

        def make_task(name):
            return lambda: (
                name,
                getattr(training, name)(spark, awkward_tables, FEW_TREES)
                .toArrow()
                .to_pandas(),
            )

        return dict(
            run_concurrently(
                spark,
                map(
                    make_task,
                    [*query_names.split(), "retention_report", "saved_model_metrics"],
                ),
            )
        )

    def test_every_labelled_customer_is_scored_in_assigned_split(
        self, spark, awkward_tables, results
    ):
        scored_pdf = results["train_churn_model"]
        split_rows = (
            training.stratified_split(spark, awkward_tables)
            .select(KEY, LABEL, "split")
            .collect()
        )
        assert sorted(
            zip(scored_pdf[KEY], scored_pdf[LABEL], scored_pdf.split)
        ) == sorted(map(tuple, split_rows))
        assert scored_pdf[PROBABILITY].between(0, 1).all()
        (test_auc,) = scored_pdf.test_auc.unique()
        assert test_auc == pytest.approx(
            pairwise_auc(scored_pdf[scored_pdf.split == "test"], PROBABILITY)
        )

    def test_last_learning_curve_point_matches_trained_model(self, results):
        scored_pdf = results["train_churn_model"]
        last_point = results["boosting_progress"].iloc[-1]
        train_pdf = scored_pdf[scored_pdf.split == "train"]
        log_loss = -np.log(
            np.where(
                train_pdf[LABEL] == 1,
                train_pdf[PROBABILITY],
                1 - train_pdf[PROBABILITY],
            )
        )
        balanced_loss = (
            log_loss[train_pdf[LABEL] == 1].mean()
            + log_loss[train_pdf[LABEL] == 0].mean()
        ) / 2
        assert list(last_point) == pytest.approx(
            [
                3,
                len(train_pdf),
                len(scored_pdf) - len(train_pdf),
                balanced_loss,
                scored_pdf.test_auc[0],
            ]
        )

    def test_folds_cover_all_labelled_rows(self, results):
        folds_pdf = results["cross_validated_auc"]
        scored_pdf = results["train_churn_model"]
        assert sorted(folds_pdf.fold) == [1, 2, 3, 4, 5]
        assert (
            set(folds_pdf.total_rows)
            == {folds_pdf.fold_rows.sum()}
            == {len(scored_pdf)}
        )
        assert (
            set(folds_pdf.total_churners)
            == {folds_pdf.fold_churners.sum()}
            == {scored_pdf[LABEL].sum()}
        )
        assert list(folds_pdf.mean_auc) == pytest.approx(
            [statistics.fmean(folds_pdf.auc)] * 5
        )
        assert list(folds_pdf.std_auc) == pytest.approx(
            [statistics.pstdev(folds_pdf.auc)] * 5
        )

    def test_known_churn_driver_is_most_important_feature(self, results):
        importance_pdf = results["trained_feature_importance"].sort_values(
            "importance_rank"
        )
        assert list(importance_pdf.importance_rank) == list(range(1, 16))
        assert (
            importance_pdf.feature.is_unique
            and importance_pdf.importance.is_monotonic_decreasing
        )
        assert importance_pdf.feature.iloc[0] in (SATISFACTION, SATISFACTION_FLAG)
        assert 15 / 22 <= importance_pdf.importance.sum() <= 1 + 1e-12

    def test_reloaded_model_reproduces_scores_for_all_valid_requests(
        self, awkward_tables, results
    ):
        scored_pdf = results["reload_and_score"]
        valid_requests = run_sql(
            f"SELECT request_id FROM ({VALIDATE_REQUESTS}) WHERE is_valid",
            awkward_tables,
        )
        assert sorted(scored_pdf[REQUEST]) == sorted(
            valid_requests[REQUEST].to_pylist()
        )
        assert (
            scored_pdf[PROBABILITY].between(0, 1).all()
            and scored_pdf[PROBABILITY].nunique() > 1
        )
        assert list(scored_pdf[PROBABILITY]) == list(scored_pdf.probability_before)

    def test_saved_metrics_match_training_results(self, results):
        metrics_pdf = results["saved_model_metrics"].sort_values("item_no")
        scored_pdf = results["train_churn_model"]
        test_pdf = scored_pdf[scored_pdf.split == "test"]
        folds_pdf = results["cross_validated_auc"].sort_values("fold")
        metric_values = dict(zip(metrics_pdf.metric, metrics_pdf.metric_value))
        assert (
            len(metrics_pdf)
            == len(metrics_pdf.drop_duplicates(["metric", "item_no"]))
            == 32
        )
        sizes = set(
            zip(metrics_pdf.n_train, metrics_pdf.n_test, metrics_pdf.test_churners)
        )
        assert sizes == {
            (len(scored_pdf) - len(test_pdf), len(test_pdf), test_pdf[LABEL].sum())
        }
        assert (
            metric_values["tp"]
            == test_pdf[LABEL][test_pdf[PROBABILITY] > 0.5].sum()
            == test_pdf[LABEL].sum() - metric_values["fn"]
        )
        assert metric_values["roc_auc"] == pytest.approx(scored_pdf.test_auc[0])
        assert metric_values["cv_std"] == pytest.approx(
            statistics.pstdev(folds_pdf.auc)
        )
        assert list(
            metrics_pdf.metric_value[metrics_pdf.metric == "cv_auc"]
        ) == pytest.approx(list(folds_pdf.auc))
        importance_pdf = results["trained_feature_importance"].sort_values(
            "importance_rank"
        )
        assert list(metrics_pdf.feature.dropna()) == list(importance_pdf.feature)

    def test_retention_report_counts_only_held_out_customers(self, results):
        scored_pdf = results["train_churn_model"]
        report_pdf = results["retention_report"].sort_values("threshold")
        test_pdf = scored_pdf[scored_pdf.split == "test"]
        assert list(report_pdf.threshold) == [0.3, 0.4, 0.5, 0.6, 0.7, 0.8]
        for row in report_pdf.itertuples():
            targeted_pdf = test_pdf[test_pdf[PROBABILITY] >= row.threshold]
            assert (row.test_rows, row.test_churners) == (
                len(test_pdf),
                test_pdf[LABEL].sum(),
            )
            assert (row.n_targeted, row.tp) == (
                len(targeted_pdf),
                targeted_pdf[LABEL].sum(),
            )
            assert row.is_best == (row.Index == report_pdf.net_impact.idxmax())


@pytest.mark.parametrize(
    "rows_per_task", [1_000, 100], ids=["one task", "several tasks"]
)
def test_fit_is_independent_of_input_partitioning(
    spark, awkward_tables, monkeypatch, rows_per_task
):
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", rows_per_task)
    features_df = tables.build_feature_set(spark, awkward_tables).table
    assert_same_rows(
        Experiment(features_df, FEW_TREES).fit(),
        Experiment(features_df.repartition(5), FEW_TREES).fit(),
    )
    with pytest.raises(InvalidInputError, match="no labelled rows .* features stage"):
        Experiment(features_df.limit(0))


def test_study_with_capped_training_rows_uses_full_evaluation_sets(
    spark, awkward_tables, tmp_path, monkeypatch
):
    calls = []

    def spy_place_vectors(examples, tasks):
        calls.append((examples.count(), tasks))
        return boosting.place_vectors(examples, tasks)

    monkeypatch.setattr("keepline.model.training.place_vectors", spy_place_vectors)
    feature_set = tables.build_feature_set(spark, awkward_tables)
    capped_settings = replace(FEW_TREES, max_fit_rows=150, fit_partitions=2)
    paths = feature_set.folder, str(tmp_path / "model"), str(tmp_path / "report")
    study = run_retention_study(spark, *paths, capped_settings, cross_validate=True)
    report = {name: df.toPandas() for name, df in study.items()}
    metrics = load_metrics(spark, paths[1])
    labelled_count = feature_set.table.where(f"{LABEL} IN (0, 1)").count()
    assert calls == [(150, 2)]
    assert metrics["settings"].select(
        "max_fit_rows", "fit_partitions", "fit_rows"
    ).collect() == [(150, 2, 150)]
    assert (
        sum(fold.fold_rows for fold in metrics["cross_validation"].collect())
        == labelled_count
        > capped_settings.max_fit_rows
    )

    test_pdf = report["scored_test"]
    assert len(test_pdf) == math.ceil(labelled_count / 5)
    for point in report["precision_recall"].itertuples():
        targeted_labels = test_pdf.actual_churn[
            test_pdf[PROBABILITY] >= point.threshold
        ]
        assert point.precision == pytest.approx(targeted_labels.mean())
        assert point.recall == pytest.approx(
            targeted_labels.sum() / test_pdf.actual_churn.sum()
        )
    tiers_pdf = report["tiers"].dropna().set_index("risk_segment").sort_index()
    assert (
        tiers_pdf.customers.to_dict() == test_pdf.risk_segment.value_counts().to_dict()
    )
    churn_by_tier = 100 * test_pdf.groupby("risk_segment").actual_churn.mean()
    assert list(tiers_pdf.actual_churn_pct) == pytest.approx(
        list(churn_by_tier), abs=0.051
    )
    churn_rates = [
        tiers_pdf.actual_churn_pct.get(f"{tier} Risk", math.nan)
        for tier in ("Low", "Medium", "High")
    ]
    assert report["tier_order"].is_monotonic[0] == (
        churn_rates[0] <= churn_rates[1] <= churn_rates[2]
    )
    assert report["impact"].targeted[0] == (
        test_pdf.risk_segment == "High Risk"
    ).sum() * 100_000 // len(test_pdf)
    assert report["shapley_waterfall"].sort_values("step_no").running_total.iloc[
        -1
    ] == pytest.approx(test_pdf.margin.max())

    saved_model = ChurnModel.load(spark, paths[1])
    explained_pdf = saved_model.explain(
        assemble_inputs(study["scored_test"], saved_model.features)
    ).toPandas()
    contributions = np.stack(explained_pdf[CONTRIBUTIONS_COLUMN])
    assert list(explained_pdf.base_value + contributions.sum(axis=1)) == pytest.approx(
        list(explained_pdf.margin)
    )
    mean_abs_effects = dict(zip(saved_model.features, abs(contributions).mean(axis=0)))
    summary_pdf = report["shapley_summary"].sort_values("effect_rank")
    assert list(summary_pdf.mean_abs_effect) == pytest.approx(
        [mean_abs_effects[name] for name in summary_pdf.feature]
    )
    assert list(summary_pdf.mean_abs_effect) == pytest.approx(
        sorted(mean_abs_effects.values(), reverse=True)[:12]
    )


def test_single_class_input_produces_probabilities_and_null_auc(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"subscribers": [make_subscriber(i, churn=0) for i in range(3)]}
    )
    scored_rows = training.train_churn_model(spark, data_dir, FEW_TREES).collect()
    assert len(scored_rows) == 3
    assert all(
        0 < row[PROBABILITY] < 0.5 and row.test_auc is None for row in scored_rows
    )


class TestQualityWithDefaultSettings:
    """The rule score is the baseline because it approximates how churn is generated in these tables."""

    @pytest.fixture(scope="class")
    @classmethod
    def refreshed(cls, spark, tmp_path_factory):
        """Run a refresh from 10,000 synthetic export lines in the background, since the other fits leave cores idle."""
        records = [make_subscriber(i) for i in range(10_000)]
        records_by_table = {
            "subscribers": records,
            "export_lines": export_lines([*map(csv_line, records)], 5_000),
        }
        data_dir = write_tables(tmp_path_factory.mktemp("exports"), records_by_table)
        with ThreadPoolExecutor() as pool:
            yield pool.submit(
                lambda: training.refresh_from_exports(spark, data_dir).join(
                    rule_score(spark, data_dir), KEY
                )
            )

    @pytest.fixture(scope="class")
    @classmethod
    def saved(cls, spark, medium_tables, tmp_path_factory, refreshed):
        feature_set = tables.build_feature_set(spark, medium_tables)
        model_path = str(tmp_path_factory.mktemp("model"))
        scored_df = run_training(spark, feature_set.folder, model_path).scored.select(
            KEY, LABEL, "split", PROBABILITY
        )
        comparison_pdf = (
            scored_df.join(rule_score(spark, medium_tables), KEY).toArrow().to_pandas()
        )
        return (
            resolve_input_path(spark, model_path, "the model"),
            comparison_pdf,
            feature_set.table,
        )

    @pytest.mark.parametrize("job", ["train", "refresh"])
    def test_held_out_auc_is_near_baseline_and_predictions_are_balanced(
        self, saved, refreshed, job
    ):
        scored_pdf = saved[1] if job == "train" else refreshed.result().toPandas()
        test_pdf, train_pdf = (
            scored_pdf[scored_pdf.split == split] for split in ("test", "train")
        )
        assert (
            pairwise_auc(test_pdf, PROBABILITY)
            >= pairwise_auc(test_pdf, "score") - 0.07
        )
        assert 0.9 <= train_pdf.groupby(LABEL)[PROBABILITY].mean().sum() <= 1.1

    def test_cross_validated_auc_is_near_baseline(self, spark, saved):
        model_dir, scored_pdf, _ = saved
        mean_auc = spark.read.parquet(f"{model_dir}/cross_validation").first().mean_auc
        assert -0.06 <= mean_auc - pairwise_auc(scored_pdf, "score") <= 0.04

    def test_training_loss_decreases_as_trees_are_added(self, spark, saved):
        model_dir, _, features_df = saved
        curve = sorted(
            Experiment(features_df)
            .learning_curve(spark.read.parquet(f"{model_dir}/nodes"))
            .collect()
        )
        assert [row.trees for row in curve] == list(range(10, 201, 10))
        assert (
            max(np.diff([row.train_loss for row in curve]))
            < 0
            < curve[-1].train_loss
            < 0.693
        )

    def test_top_features_include_satisfaction_or_complaints(self, spark, saved):
        top_features = (
            spark.read.parquet(f"{saved[0]}/importance")
            .where("importance_rank <= 5")
            .collect()
        )
        assert any(
            "csat" in row.feature or "omplain" in row.feature for row in top_features
        )

    def test_new_request_scores_correlate_with_rule_score(
        self, spark, medium_tables, saved
    ):
        responses_df = build_responses(
            tables.read(spark, medium_tables, "form_requests"),
            ChurnModel.load(spark, saved[0]),
        )
        assert responses_df.agg(corr(PROBABILITY, rule_probability())).first()[0] >= 0.7
