"""Tests for evaluation metrics, risk tiers and campaign economics, using scores with known results."""

import math
import random

import numpy as np
import pytest

from keepline.operators import economics, evaluation, retention
from keepline.operators.correlation import correlations
from keepline.operators.economics import Campaign
from tests.made_up import NAN, frame, make_outcomes_df


@pytest.fixture(scope="module")
def eight(spark):
    valid_rows = [
        (0.9, 1),
        (0.7, 1),
        (0.7, 0),
        (0.5, 1),
        (0.4, 0),
        (0.3, 0),
        (0.3, 1),
        (0.1, 0),
    ]
    return make_outcomes_df(
        spark,
        [*valid_rows, (NAN, 1), (None, 1), (64.0, 1), (-1.0, 0), (0.8, None), (0.8, 2)],
    )


def test_ranking_metrics(eight):
    assert tuple(evaluation.area_under_curve(eight).first()) == (4, 4, 0.75)
    assert list(map(tuple, evaluation.confusion(eight).collect())) == [
        ("above", 3, 1, 2, 2),
        ("at_least", 3, 1, 1, 3),
    ]
    points = [(row.fp, row.tp) for row in sorted(evaluation.roc_curve(eight).collect())]
    assert points == [(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (3, 4), (4, 4)]


def test_roc_curve_drops_intermediate_points(spark):
    outcomes_df = make_outcomes_df(
        spark, [(0.9, 1), (0.8, 1), (0.7, 1), (0.3, 0), (0.2, 0), (0.1, 0)]
    )
    thresholds = dict(
        evaluation.roc_curve(outcomes_df).select("point_no", "threshold").collect()
    )
    assert thresholds == {0: math.inf, 1: 0.9, 2: 0.7, 3: 0.1}


def test_tiers_and_thresholds(eight):
    tiers_df = retention.summarise_tiers(eight)
    assert [(row.customers, row.actual_churn_pct) for row in tiers_df.collect()] == [
        (3, 66.7),
        (2, 50.0),
        (3, 33.3),
    ]
    assert retention.check_tier_order(tiers_df).first().is_monotonic
    impacts = [row.net_impact for row in economics.sweep_thresholds(eight).collect()]
    assert impacts == [610_000, 470_000, 520_000, 330_000, 330_000, 190_000]
    high_cost_df = economics.find_best_thresholds(eight, Campaign(promo_cost=200_000))
    assert {row.candidates: row.threshold for row in high_cost_df.collect()} == {
        "grid": 0.8,
        "all_scores": 0.9,
    }


def test_metrics_with_single_class_or_tier(spark):
    non_churners_df = make_outcomes_df(spark, [(0.2, 0), (0.1, 0)])
    assert evaluation.area_under_curve(non_churners_df).first().auc is None
    assert tuple(
        retention.check_tier_order(retention.summarise_tiers(non_churners_df)).first()
    ) == (0.0, None, None, False)
    impact = economics.project_campaign(non_churners_df).first()
    assert (impact.roi_pct, impact.payback_months) == (None, math.inf)
    assert (
        evaluation.area_under_curve(
            make_outcomes_df(spark, [(0.5, 0), (0.5, 1), (0.5, 1)])
        )
        .first()
        .auc
        == 0.5
    )


def test_classification_report_for_known_confusion_matrix(spark):
    outcomes_df = make_outcomes_df(
        spark, [(0.2, 0)] * 940 + [(0.6, 0)] * 246 + [(0.2, 1)] * 100 + [(0.6, 1)] * 114
    )
    churner_metrics = (
        evaluation.class_report(outcomes_df).filter("row_name = '1'").first()
    )
    assert [round(value, 4) for value in churner_metrics[1:]] == [
        0.3167,
        0.5327,
        0.3972,
        214,
        0.7529,
    ]


def test_campaign_projection_uses_integer_customer_counts(spark):
    outcomes_df = make_outcomes_df(
        spark, [(0.9, 1)] * 55 + [(0.7, 0)] * 83 + [(0.1, 0)] * 1_262
    )
    impact = economics.project_campaign(outcomes_df).first()
    assert (impact.targeted, impact.churners, impact.retained, impact.net_impact) == (
        9_857,
        3_928,
        1_571,
        449_750_000,
    )
    assert (round(impact.roi_pct, 1), round(impact.payback_months, 1)) == (91.3, 3.1)


def test_correlations_are_numerically_stable_with_many_batches_and_large_offsets(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(5)
    rows = []
    for _ in range(500):
        signal = rng.randint(0, 64) / 64
        sparse = signal + rng.random() if rng.random() < 0.3 else None
        rows.append(
            {
                "offset": 1e7 + signal,
                "gappy": sparse,
                "flat_beside_gappy": 0.1 if sparse else rng.random(),
            }
        )
    rows.append({"offset": 1e15, "gappy": None, "flat_beside_gappy": None})
    df = frame(spark, rows, dict.fromkeys(rows[0], "double")).repartition(5)
    for a, b, pair_count, actual in correlations(df, list(rows[0])).collect():
        x, y = np.array(
            [
                (row[a], row[b])
                for row in rows
                if row[a] is not None and row[b] is not None
            ]
        ).T
        assert pair_count == len(x)
        assert actual == (
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-8)
            if np.ptp(x) and np.ptp(y)
            else None
        )
