"""Tests for scores and Shapley values against a brute-force reference that enumerates all feature subsets."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from keepline.errors import InvalidInputError
from keepline.functions.features import derived_features
from keepline.functions.tiers import TIERS
from keepline.model import shapley, trees
from keepline.model.churn_model import ChurnModel
from keepline.queries import scoring, tables
from keepline.queries.scoring_sql import SCORED_CUSTOMERS
from keepline.schema import CITY, COMPLAINTS, FEATURES, KEY, PROBABILITY
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import TABLE_TYPES, frame, generate_random_trees


def _brute_force_shapley(nodes, features, inputs):
    """Return the base value, plus the margin and Shapley values for each input row."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    columns = dict(zip(features, np.array(inputs, dtype=float).T))

    def get_leaf_paths(node):
        if node["is_leaf"]:
            return [(node["leaf_value"], [])]
        column = columns[node["feature"]]
        next_ids = np.where(column < node["threshold"], node["yes_id"], node["no_id"])
        next_ids[np.isnan(column)] = node["missing_id"]
        return [
            (
                value,
                [
                    (
                        node["feature"],
                        next_ids == child_id,
                        nodes_by_id[child_id]["cover"] / node["cover"],
                    ),
                    *splits,
                ],
            )
            for child_id in (node["yes_id"], node["no_id"])
            for value, splits in get_leaf_paths(nodes_by_id[child_id])
        ]

    base_value = 0.0
    margins = np.zeros(len(inputs))
    shap_values = {name: np.zeros(len(inputs)) for name in features}
    for value, splits in (
        path
        for node in nodes
        if node["node_depth"] == 0
        for path in get_leaf_paths(node)
    ):
        path_features = frozenset(name for name, _, _ in splits)
        subset_values = {
            frozenset(subset): value
            * math.prod(
                mask if name in subset else weight for name, mask, weight in splits
            )
            for size in range(len(path_features) + 1)
            for subset in itertools.combinations(path_features, size)
        }
        base_value = base_value + subset_values[frozenset()]
        margins = margins + subset_values[path_features]
        for subset in subset_values:
            for name in path_features - subset:
                denominator = len(path_features) * math.comb(
                    len(path_features) - 1, len(subset)
                )
                shap_values[name] += (
                    subset_values[subset | {name}] - subset_values[subset]
                ) / denominator
    return base_value, margins, np.array(list(shap_values.values())).T


@pytest.mark.parametrize(
    "depths",
    [[0], [1, 0, 1], [5] * 6, [9, 11]],
    ids=["leaf", "stumps", "standard", "deep"],
)
def test_random_tree_margins_and_shapley_values_match_brute_force(
    spark, settings, depths
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(8)
    features = list("abcdefg")
    nodes = generate_random_trees(rng, features[:-1], depths, stop=0.1)
    inputs = [
        [rng.choice([None, *np.arange(-1.5, 3, 0.5).tolist()]) for _ in features]
        for _ in range(60)
    ] * 2
    ensemble = trees.read_ensemble(
        frame(spark, nodes, TABLE_TYPES["model_nodes"]), features
    )
    df = frame(spark, [{"inputs": row} for row in inputs], {"inputs": "doubles"})
    actual = df.select(
        trees.margin(ensemble, "inputs"), shapley.contributions(ensemble, "inputs")
    ).collect()

    base_value, margins, shap_values = _brute_force_shapley(nodes, features, inputs)
    assert shapley.base_value(ensemble) == pytest.approx(base_value)
    np.testing.assert_allclose([row[0] for row in actual], margins, atol=1e-12)
    np.testing.assert_allclose([row[1] for row in actual], shap_values, atol=1e-12)
    assert actual[:60] == actual[60:]
    assert {row[1][-1] for row in actual} == {0.0}


class TestStoredModel:
    @pytest.fixture(scope="class", params=["small_tables", "awkward_tables"])
    @classmethod
    def folder(cls, request):
        return request.getfixturevalue(request.param)

    @pytest.fixture(scope="class")
    @classmethod
    def truth(cls, folder):
        first_seen_sql = (
            "(SELECT customer_id, min(ingest_seq) AS seq FROM subscribers GROUP BY ALL)"
        )
        ranked_sql = f"FROM ({SCORED_CUSTOMERS}) JOIN {first_seen_sql} USING (customer_id) ORDER BY margin DESC, seq"
        customers = run_sql(ranked_sql, folder).to_pylist()
        nodes = run_sql("FROM model_nodes", folder).to_pylist()
        base_value, _, shap_values = _brute_force_shapley(
            nodes, FEATURES, [customer["inputs"] for customer in customers]
        )
        return customers, base_value, shap_values

    def test_shapley_values(self, spark, folder, truth):
        customers, base_value, shap_values = truth
        result_df = scoring.shapley_values(spark, folder)
        actual = {row[0]: row[1:] for row in result_df.collect()}
        assert result_df.columns[3:] == [f"phi_{name}" for name in FEATURES]
        assert len(actual) == len(customers)
        for customer, row in zip(customers, shap_values):
            np.testing.assert_allclose(
                actual[customer[KEY]],
                [base_value, customer["margin"], *row],
                atol=1e-12,
            )

    def test_shapley_summary(self, spark, folder, truth):
        customers, _, shap_values = truth
        inputs = np.array([customer["inputs"] for customer in customers], dtype=float)
        effects = []
        for name, column, effect in zip(FEATURES, inputs.T, shap_values.T):
            not_null = ~np.isnan(column)
            effects.append(
                (
                    -np.abs(effect).mean(),
                    name,
                    np.sign(np.cov(column[not_null], effect[not_null])[0, 1]),
                )
            )
        assert [
            tuple(row)
            for row in scoring.shapley_summary(spark, folder)
            .orderBy("effect_rank")
            .collect()
        ] == [
            (name, rank, pytest.approx(-neg_importance), direction)
            for rank, (neg_importance, name, direction) in enumerate(
                sorted(effects)[:12], start=1
            )
        ]

    def test_shapley_by_input(self, spark, folder, truth):
        customers, _, shap_values = truth
        effects_by_bin = defaultdict(list)
        for customer, row in zip(customers, shap_values):
            for name, value, effect in zip(FEATURES, customer["inputs"], row):
                effects_by_bin[
                    name, None if value is None else math.floor(4 * value) / 4
                ].append(effect)
        assert {
            row[:2]: row[2:]
            for row in scoring.shapley_by_input(spark, folder).collect()
        } == {
            bin_key: pytest.approx(
                (len(effects), np.mean(effects), min(effects), max(effects))
            )
            for bin_key, effects in effects_by_bin.items()
        }

    def test_shapley_waterfall(self, spark, folder, truth):
        customers, base_value, shap_values = truth
        ranked = sorted(
            zip(FEATURES, shap_values[0]), key=lambda pair: (-abs(pair[1]), pair[0])
        )
        steps = [
            ("base", base_value),
            *ranked[:7],
            ("other", sum(value for _, value in ranked[7:])),
        ]
        running_totals = list(itertools.accumulate(value for _, value in steps))
        assert running_totals[-1] == pytest.approx(customers[0]["margin"])
        assert sorted(
            map(tuple, scoring.shapley_waterfall(spark, folder).collect())
        ) == [
            (
                i,
                customers[0][KEY],
                name,
                pytest.approx(value),
                pytest.approx(running_totals[i]),
            )
            for i, (name, value) in enumerate(steps)
        ]

    def test_high_risk_drivers(self, spark, folder, truth):
        customers, _, shap_values = truth
        expected = {}
        for customer, row in zip(customers, shap_values):
            drivers = sorted(
                (-value, name) for name, value in zip(FEATURES, row) if value > 0
            )
            for rank, (value, name) in enumerate(
                drivers[:3] if customer[PROBABILITY] >= 0.7 else [], start=1
            ):
                expected[customer[KEY], rank] = (
                    name,
                    pytest.approx(-value),
                    pytest.approx(customer[PROBABILITY]),
                )
        assert expected
        assert {
            row[:2]: row[2:]
            for row in scoring.high_risk_drivers(spark, folder).collect()
        } == expected

    def test_agent_briefings_describe_action_and_reasons(self, spark, folder, truth):
        briefings = {
            row[KEY]: row for row in scoring.agent_briefings(spark, folder).collect()
        }
        advice = {tier.action: tier.advice for tier in TIERS}
        assert len(briefings) == len(truth[0])
        for customer in truth[0]:
            briefing = briefings[customer[KEY]]
            reasons = customer["reasons"].split(",")
            assert (briefing.advice, briefing.escalate) == (
                advice[customer["next_action"]],
                customer["escalate"],
            )
            assert len(briefing.concerns.split("; ")) == len(reasons)
            complaints_text = f"Complaints in six months: {customer[COMPLAINTS]}"
            assert (complaints_text in briefing.concerns) == (
                "high_complaints" in reasons
            )


@pytest.mark.parametrize(
    "query",
    [
        scoring.shapley_values,
        scoring.shapley_summary,
        scoring.shapley_waterfall,
        scoring.high_risk_drivers,
    ],
)
def test_explanations_are_empty_without_customers(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_scoring_ignores_column_order_and_reports_missing_columns(
    spark, awkward_tables
):
    model, clean_df = tables.load_model_and_clean_table(spark, awkward_tables)
    reordered_df = clean_df.selectExpr("1 AS extra", *reversed(clean_df.columns))
    assert_same_rows(
        *(
            model.score_customers(df).select(KEY, PROBABILITY)
            for df in (reordered_df, clean_df)
        )
    )
    with pytest.raises(InvalidInputError, match="kota, engagement_score"):
        model.score(
            clean_df.withColumns(derived_features()).drop(CITY, "engagement_score")
        )


def test_rejects_oversized_or_inconsistent_model(spark, awkward_tables, monkeypatch):
    with pytest.raises(InvalidInputError, match="no input: .*usia"):
        trees.read_ensemble(
            tables.read(spark, awkward_tables, "model_nodes"), ["gender"]
        )
    monkeypatch.setattr(trees, "MAX_NODES", 10)
    with pytest.raises(InvalidInputError, match="more than 10 nodes"):
        ChurnModel.load(spark, awkward_tables)
