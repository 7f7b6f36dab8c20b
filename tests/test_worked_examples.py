"""Check queries against hand-calculated results on a small synthetic customer dataset."""

import math
from collections import Counter
from datetime import UTC, datetime

import pytest

from keepline import schema
from keepline.operators.retention import join_profiles_with_scores
from keepline.queries import (
    evaluation,
    exploration,
    features,
    preparation,
    profiling,
    retention,
    scoring,
)
from keepline.schema import (
    CITY,
    COMPLAINTS,
    FEE,
    KEY,
    LOGINS,
    PLAN,
    SATISFACTION,
    TENURE,
    USAGE,
)
from tests.made_up import TABLE_TYPES, frame, request, make_subscriber, write_tables

COLUMNS = (CITY, PLAN, TENURE, COMPLAINTS, SATISFACTION, "churn")
CUSTOMERS = [
    ("Medan", "Prabayar", 0, 2, 1, 1),
    ("Medan", "Prabayar", 2, 2, 1, 0),
    ("Medan", "Hybrid", 2, 0, 5, 0),
    ("Medan", "Hybrid", 4, 0, 5, 0),
    ("Bandung", "Hybrid", 4, 5, 2, 1),
    ("Bandung", "Hybrid", 6, 0, 5, 0),
    ("Bandung", "Hybrid", 40, 0, 3, 0),
    (None, "Hybrid", 8, 0, 5, None),
]
SHARED_VALUES = {
    LOGINS: 5,
    USAGE: 0.0,
    schema.BUNDLE: "No",
    schema.WALLET: "No",
    "pernah_upgrade_paket": "No",
}
# (customer number, scoring month, score, actual churn)
SCORES = [
    (1, 1, 0.9, 1),
    (2, 2, 0.6, 0),
    (3, 3, 0.2, 0),
    (4, 7, 0.6, 1),
    (5, 8, 0.5, 1),
    (6, 9, 0.5, 0),
    (7, 9, 64, 1),
]


def make_stump(
    feature: str, threshold: float, yes_value: float, no_value: float
) -> list[dict]:
    child_ids = [(1, 2, 1), (1, 1, 1), (2, 2, 2)]
    nodes = [
        {
            "node_id": node,
            **dict(zip(("yes_id", "no_id", "missing_id"), child_ids[node])),
        }
        for node in range(3)
    ]
    leaf = {
        "tree_no": 0,
        "node_depth": 1,
        "is_leaf": True,
        "feature": "",
        "threshold": 0,
        "gain": 0,
        "cover": 1,
    }
    root = leaf | {
        "node_depth": 0,
        "is_leaf": False,
        "feature": feature,
        "threshold": threshold,
        "cover": 2,
    }
    values = [{"leaf_value": value} for value in (0, yes_value, no_value)]
    return [
        node | attrs | value
        for node, attrs, value in zip(nodes, (root, leaf, leaf), values)
    ]


def make_model_inputs(cities: list[str]) -> list[dict]:
    classes = dict.fromkeys(schema.ENCODED_COLUMNS, ["No"]) | {CITY: cities}
    return [
        {
            "feature": name,
            "slot": slot,
            "classes": classes.get(name, []),
            "center": 0,
            "spread": 1,
        }
        for slot, name in enumerate(schema.FEATURES)
    ]


def collect_rows(df, condition: str, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.filter(condition).selectExpr(*columns).collect()))


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    records = [
        make_subscriber(number, **SHARED_VALUES, **dict(zip(COLUMNS, row)))
        for number, row in enumerate(CUSTOMERS, 1)
    ]
    duplicate_ids = {9: "CUST-00005", 10: "CUST-00002", 11: "CUST-00005"}
    duplicates = [
        make_subscriber(seq, customer_id=customer_id, kota="Bandung")
        for seq, customer_id in duplicate_ids.items()
    ]
    scores = [
        dict(
            zip(
                TABLE_TYPES["legacy_scores"],
                (
                    f"CUST-0000{number}",
                    datetime(2026, month, 9, tzinfo=UTC),
                    score,
                    churn,
                ),
            )
        )
        for number, month, score, churn in SCORES
    ]
    requests = [
        request(1, kota="Medan", tenure_bulan=3),
        *[request(2, kota="Atlantis", tenure_bulan=4)] * 2,
    ]
    filters = [
        {"filter_id": 1, "cities": ["Medan"]},
        {"filter_id": 2, "plans": ["none"]},
        {"filter_id": 3},
    ]
    tables = {
        "subscribers": records + duplicates,
        "legacy_scores": scores,
        "form_requests": requests,
        "overview_filters": filters,
        "model_inputs": make_model_inputs(["Bandung", "Medan"]),
        "model_nodes": make_stump(TENURE, 3, 1.0, -1.0),
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_histograms(spark, folder):
    # Eight tenures with a range of 40 and a small IQR: ceil(2 * sqrt(8)) gives six bins.
    histograms_df = exploration.numeric_histograms(spark, folder)
    tenure_bins = collect_rows(
        histograms_df, f"column_name = '{TENURE}'", "bin_end", "customers"
    )
    assert tenure_bins == approx_rows(
        [(40 * end / 6, count) for end, count in enumerate([6, 1, 0, 0, 0, 1], 1)]
    )
    # Engagement is 2 + 2 * satisfaction here, giving 4, 4, 6, 8, 12, 12 and 12.
    bins_by_class = collect_rows(
        exploration.engagement_histogram_by_class(spark, folder), "true", "*"
    )
    assert bins_by_class == [
        (0, 4, 6, 1, 1),
        (1, 6, 8, 0, 1),
        (2, 8, 10, 1, 0),
        (3, 10, 12, 3, 0),
    ]


def test_engagement_density_curve_for_churned_customers(spark, folder):
    bandwidth = math.sqrt(2) * 2**-0.2
    density_at_min = (1 + math.exp(-((2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    curve = collect_rows(
        exploration.density_curves(spark, folder),
        "series = 'engagement_1'",
        "x",
        "density",
        "bandwidth",
    )
    assert (len(curve), curve[0], curve[-1][0]) == (
        200,
        pytest.approx((4, density_at_min, bandwidth)),
        pytest.approx(12),
    )


def test_box_plot_stats(spark, folder):
    stats = collect_rows(
        exploration.box_stats(spark, folder),
        f"column_name = '{TENURE}'",
        "* EXCEPT (column_name)",
    )
    assert stats == [(0, 5, 2, 4, 6, 2, 6, 1), (1, 2, 1, 2, 3, 0, 4, 0)]


def test_churn_pivot(spark, folder):
    assert collect_rows(exploration.churn_pivot(spark, folder), "true", "*") == [
        ("0", None, None, 0, None, 0),
        ("2", 50, None, None, None, None),
        ("3+", None, 100, None, None, None),
    ]


def test_saved_filters(spark, folder):
    overview_df = exploration.filtered_overview(spark, folder)
    assert collect_rows(
        overview_df,
        "dimension IN ('all', 'paket') AND filter_id < 3",
        "* EXCEPT (dimension)",
    ) == [
        (1, "Hybrid", 2, 0, 0),
        (1, "Prabayar", 2, 1, 50),
        (1, "all", 4, 1, 25),
        (2, "all", 0, 0, None),
    ]
    heatmap = collect_rows(
        exploration.filtered_churn_heatmap(spark, folder), "filter_id < 3", "*"
    )
    assert heatmap == [(1, "0", 5, 2, 0), (1, "2", 1, 2, 50)]
    correlations_df = exploration.filtered_correlations(spark, folder)
    tenure_churn_filter = f"column_a = '{TENURE}' AND column_b = 'churn'"
    correlations = collect_rows(
        correlations_df, tenure_churn_filter, "filter_id", "pair_rows", "correlation"
    )
    overall_corr = (4 - 58 * 2 / 7) / math.sqrt((1_676 - 58**2 / 7) * (2 - 4 / 7))
    assert correlations == approx_rows(
        [(1, 4, -2 / math.sqrt(8 * 0.75)), (2, 0, None), (3, 7, overall_corr)]
    )


def test_survival_curves(spark, folder):
    curves_df = exploration.survival_curves(spark, folder)
    assert collect_rows(
        curves_df, "dimension = 'all'", "* EXCEPT (dimension, category)"
    ) == approx_rows(
        [
            (0, 7, 1, 0, 1 / 7, 6 / 7),
            (2, 6, 0, 2, 0, 6 / 7),
            (4, 4, 1, 1, 1 / 4, 9 / 14),
            (6, 2, 0, 1, 0, 9 / 14),
            (40, 1, 0, 1, 0, 9 / 14),
        ]
    )


def test_duplicate_rows_and_categorical_summary(spark, folder):
    duplicates = collect_rows(
        profiling.duplicate_rows(spark, folder),
        "true",
        "id_rank",
        "copy_no",
        "ingest_seq",
        CITY,
    )
    assert duplicates[:2] == [(1, 1, 2, "Medan"), (1, 2, 10, "Bandung")]
    assert duplicates[2:] == [
        (2, 1, 5, "Bandung"),
        (2, 2, 9, "Bandung"),
        (2, 3, 11, "Bandung"),
    ]
    summary = collect_rows(
        profiling.describe_categorical(spark, folder),
        f"column_name IN ('{KEY}', '{CITY}')",
        "*",
    )
    assert summary == [(KEY, 11, 8, "CUST-00005", 3), (CITY, 10, 2, "Bandung", 6)]


def test_legacy_score_evaluation_metrics(spark, folder):
    assert collect_rows(
        evaluation.auc_by_quarter(spark, folder), "true", "*"
    ) == approx_rows(
        [("2026-Q1", 3, 1, 1.7 / 3, 1, None), ("2026-Q3", 3, 2, 1.6 / 3, 0.75, -0.25)]
    )
    by_city = collect_rows(
        evaluation.performance_by_group(spark, folder),
        f"dimension = '{CITY}'",
        "* EXCEPT (dimension)",
    )
    assert by_city == approx_rows(
        [("Bandung", 2, 1, 0, 0, 0.5), ("Medan", 4, 2, 2 / 3, 1, 3.5 / 4)]
    )
    # Rule-based scores are 0.75, 0.2 and 0.65 for churned customers, and 0.75, 0.2 and 0.05 for retained customers.
    assert collect_rows(
        evaluation.compare_scorers(spark, folder), "true", "*"
    ) == approx_rows(
        [
            ("legacy", 6, 7 / 9, 5, 3, 470_000),
            ("rule", 6, 6 / 9, 3, 2, 330_000),
            ("stored_model", 6, 3 / 9, 3, 1, 90_000),
        ]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_profile_join_handles_invalid_scores_and_null_duplicate_or_unmatched_keys(
    spark, how
):
    customer_ids = ["high", "twice", "blank", "nan", "beyond", "unscored", None]
    profiles_df = frame(
        spark,
        [{KEY: key, CITY: "Medan"} for key in customer_ids],
        {KEY: "string", CITY: "string"},
    )
    raw_scores = [
        ("high", 0.7),
        ("twice", 0.4),
        ("twice", 0.0),
        ("blank", None),
        ("nan", math.nan),
        ("beyond", 64.0),
    ]
    raw_scores += [("unknown", 0.9), (None, 0.9)]
    rows = [{KEY: key, "score": score, "actual_churn": 1} for key, score in raw_scores]
    scores_df = frame(spark, rows, TABLE_TYPES["legacy_scores"])
    expected = [
        ("high", 1, 0.7, "High Risk"),
        ("twice", 1, 0.4, "Medium Risk"),
        ("twice", 1, 0.0, "Low Risk"),
    ]
    expected += [(key, 1, None, None) for key in ("blank", "nan", "beyond")]
    expected += [(key, None, None, None) for key in ("unscored", None) if how == "left"]
    joined_df = join_profiles_with_scores(profiles_df, scores_df, how)
    assert joined_df.columns == [
        KEY,
        CITY,
        "actual_churn",
        "churn_probability",
        "risk_segment",
    ]
    assert Counter(map(tuple, joined_df.drop(CITY).collect())) == Counter(expected)
    assert join_profiles_with_scores(profiles_df, scores_df.limit(0), how).count() == (
        len(customer_ids) if how == "left" else 0
    )


def test_campaign_audiences(spark, folder):
    audiences_df = retention.campaign_audiences(spark, folder)
    customers_by_programme = {}
    for programme, _, customer_id in collect_rows(
        audiences_df, "true", "programme", "contact_rank", KEY
    ):
        customers_by_programme.setdefault(programme, []).append(int(customer_id[-1]))
    assert customers_by_programme.pop("wallet_link") == [2, 4, 6, 3, 7, 8]
    assert customers_by_programme == {
        "bundle_trial": [2],
        "critical_care": [2],
        "onboarding": [2, 4, 3],
    }


def test_scoring_warnings_and_input_drift(spark, folder):
    warnings = collect_rows(
        scoring.scoring_warnings(spark, folder),
        f"feature = '{CITY}' OR cause != 'unseen'",
        "*",
    )
    assert warnings == [
        (CITY, "unseen", "Bandung", 1, 0, 12.5),
        ("tenure_group", "outside_bands", "0-6", 0, 0, 0),
    ]

    def compute_psi(*proportions):
        return sum((q - p) * math.log(q / p) for p, q in proportions)

    city_psi = compute_psi((4 / 8, 1 / 2), (3 / 8, 1e-4), (1 / 8, 1e-4), (1e-4, 1 / 2))
    tenure_psi = compute_psi((2 / 8, 1), (2 / 8, 1e-4), *[(1 / 8, 1e-4)] * 4)
    drift = collect_rows(
        features.input_drift_report(spark, folder),
        f"feature IN ('{CITY}', '{TENURE}')",
        "*",
    )
    assert drift == approx_rows(
        [("2026-Q1", CITY, 2, city_psi), ("2026-Q1", TENURE, 2, tenure_psi)]
    )


def test_inverted_fee_bounds_are_swapped(spark, tmp_path):
    fees = [-30, -22, -20, -18, 7]
    data_dir = write_tables(
        tmp_path,
        {
            "subscribers": [
                make_subscriber(i, **{FEE: fee}) for i, fee in enumerate(fees)
            ]
        },
    )
    assert collect_rows(
        preparation.clean_subscribers(spark, data_dir), "true", FEE
    ) == [(-12,)] * 4 + [(0,)]


@pytest.mark.parametrize("more_values", [0, 70], ids=["inline", "joined"])
def test_lookups_handle_very_long_category_values(spark, tmp_path, more_values):
    values = ["a", "b" * 60_000, "c", *(f"d{number}" for number in range(more_values))]
    records = [
        make_subscriber(i, kota=value, paket=value, **{SATISFACTION: 5})
        for i, value in enumerate(values)
    ]
    records[0][SATISFACTION] = 1
    records.append(make_subscriber(99, kota="c", paket="a", **{SATISFACTION: None}))
    tables = {
        "subscribers": records,
        "form_requests": [
            request(i, kota=value) for i, value in enumerate([*values[:3], "unseen"])
        ],
        "model_inputs": make_model_inputs(values),
        "model_nodes": make_stump(CITY, 0.5, -1.0, 1.0),
    }
    data_dir = write_tables(tmp_path, tables)
    first_three = f"{KEY} < 'CUST-00003'"
    assert collect_rows(
        preparation.clean_subscribers(spark, data_dir),
        f"{KEY} = 'CUST-00099'",
        SATISFACTION,
    ) == [(1,)]
    assert [
        code
        for _, code in collect_rows(
            features.build_features(spark, data_dir), first_three, KEY, CITY
        )
    ] == [0, 1, 2]
    requests_df = features.transform_requests(spark, data_dir)
    assert collect_rows(requests_df, "true", "request_id", CITY) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 0),
    ]
    scores_df = scoring.score_customer_base(spark, data_dir)
    assert [
        margin for _, margin in collect_rows(scores_df, first_three, KEY, "margin")
    ] == [-1, 1, 1]
