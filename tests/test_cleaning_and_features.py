"""Tests for data cleaning and feature engineering, using tables small enough to verify by hand."""

import math

import pytest

from keepline import schema
from keepline.errors import InvalidInputError
from keepline.functions.features import (
    COMPLAINT_BUCKETS,
    TENURE_BUCKETS,
    derived_features,
)
from keepline.functions.rules import reason_names, rule_probability
from keepline.operators import cleaning
from keepline.operators.cleaning import audit_cleaning, clean_customers
from keepline.operators.encoding import Encoder, fit_scaler, fit_vocabulary
from keepline.operators.requests import validate_forms, add_form_features
from keepline.operators.validation import validate_clean_table, validate_feature_table
from keepline.schema import (
    CITY,
    FEE,
    KEY,
    PLAN,
    QUOTA,
    SATISFACTION,
    TENURE,
    UNLIMITED,
    USAGE,
)
from tests.made_up import NAN, frame, request, make_subscriber


@pytest.fixture(scope="module")
def raw(spark):
    records = [
        ("A", "Prabayar", "5", 100, 2, 10),
        ("B", "Prabayar", "Unlimited", 110, 3, None),
        ("C", "Prabayar", "10", 120, None, 20),
        ("D", "Pascabayar", "999", 130, 5, 30),
        ("E", "Pascabayar", "7.5", 140, NAN, 40),
        ("F", "Pascabayar", "25 GB", 150, None, 50),
        ("G", "Hybrid", "100", 1000, None, 60),
        ("A", "Hybrid", "50", 999, 1, 99),
    ]
    columns = (KEY, PLAN, QUOTA, FEE, SATISFACTION, USAGE)
    rows = [
        make_subscriber(i, **dict(zip(columns, record)))
        for i, record in enumerate(records)
    ]
    return frame(spark, rows[::-1], schema.RAW_TYPES)


def test_cleaning_deduplicates_imputes_and_caps_fees(raw):
    clean_df = clean_customers(raw).select(
        KEY, QUOTA, UNLIMITED, FEE, SATISFACTION, USAGE
    )
    assert sorted(map(tuple, clean_df.collect())) == [
        ("A", 5, 0, 100, 2, 10),
        ("B", 999, 1, 110, 3, 35),
        ("C", 10, 0, 120, 2, 20),
        ("D", 999, 1, 130, 5, 30),
        ("E", 7, 0, 140, 5, 40),
        ("F", None, 0, 150, 5, 50),
        # The global median is 4 after per-plan imputation; the observed scores alone would give 3.
        ("G", 100, 0, 190, 4, 60),
    ]


@pytest.mark.parametrize("inline_plans", [64, 1])
def test_imputes_global_median_when_plan_is_null(spark, monkeypatch, inline_plans):
    monkeypatch.setattr(cleaning, "MAX_INLINE_ENTRIES", inline_plans)
    plan_scores = [
        (None, 1),
        (None, None),
        ("Hybrid", 2),
        ("Hybrid", 4),
        ("Prabayar", 5),
        ("Prabayar", None),
    ]
    rows = [
        make_subscriber(i, **{PLAN: plan, SATISFACTION: score})
        for i, (plan, score) in enumerate(plan_scores)
    ]
    clean_df = clean_customers(
        frame(spark, rows, schema.RAW_TYPES), [KEY, SATISFACTION]
    )
    assert [score for _, score in sorted(clean_df.collect())] == [1, 4, 2, 4, 5, 5]


def test_cleaning_audit_reports_all_changes(raw):
    assert audit_cleaning(raw).first().asDict() == {
        "rows_before": 8,
        "rows_after": 7,
        "duplicates_removed": 1,
        "unlimited_pct": 200 / 7,
        "quota_unreadable": 1,
        "csat_imputed": 4,
        "usage_imputed": 1,
        "nulls_left": 1,
        "lower_bound": 70,
        "upper_bound": 190,
        "fees_capped": 1,
    }


def test_validation_flags_invalid_clean_table(spark):
    valid = {QUOTA: 5, UNLIMITED: 0, FEE: 50.0}
    invalid = {KEY: "CUST-00001", QUOTA: None, UNLIMITED: 2, FEE: 300.0, "churn": None}
    df = frame(
        spark,
        [make_subscriber(1, **valid), make_subscriber(2, **invalid)],
        schema.CLEAN_TYPES,
    )
    checks = validate_clean_table(df, upper_fee=200.0).collect()
    assert [row.observed for row in checks] == [2, 1, 1, 1, 1, 1]
    assert not any(row.passed for row in checks)
    with pytest.raises(InvalidInputError, match="kuota_gb is string, not int"):
        validate_clean_table(df.withColumn(QUOTA, df[QUOTA].cast("string")), 200.0)


def test_validation_flags_invalid_feature_table(spark):
    rows = [
        {KEY: "A", CITY: "Medan", FEE: -1.0, USAGE: NAN},
        {KEY: "B", CITY: "Medan", FEE: 1.0, USAGE: 3.0},
    ]
    df = frame(
        spark, rows, {KEY: "string", CITY: "string", FEE: "double", USAGE: "double"}
    )
    assert list(map(tuple, validate_feature_table(df).collect())) == [
        (CITY, False, 0, None, False),
        (FEE, True, 0, True, True),
        (USAGE, True, 1, False, False),
    ]


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            TENURE_BUCKETS,
            {
                -1: None,
                0: "0-6",
                6: "0-6",
                7: "6-12",
                13: "12-24",
                48: "24-48",
                72: "48-72",
                73: None,
            },
        ),
        (
            COMPLAINT_BUCKETS,
            {
                None: None,
                -1: None,
                0: "0",
                1: "1",
                2: "2",
                3: "3+",
                100: "3+",
                101: None,
            },
        ),
    ],
)
def test_bucket_upper_bounds_are_inclusive(spark, bands, expected):
    df = frame(spark, [{"x": x} for x in expected], {"x": "int"})
    assert dict(df.select("x", bands.label("x")).collect()) == expected


def test_derives_features_from_valid_form(spark):
    numeric = {
        TENURE: 12,
        FEE: 100.0,
        USAGE: 15.0,
        SATISFACTION: 3,
        schema.LOGINS: 8,
        schema.COMPLAINTS: 0,
    }
    categorical = {
        PLAN: "Prabayar",
        "kuota": "25 GB",
        schema.BUNDLE: "Yes",
        schema.WALLET: "Yes",
        schema.UPGRADED: "Yes",
    }
    df = add_form_features(
        validate_forms(
            frame(spark, [request(1, **numeric, **categorical)], schema.REQUEST_TYPES)
        )
    )
    row = df.select(
        "is_valid", QUOTA, *derived_features(), rule_probability(), reason_names()
    ).first()
    assert tuple(row) == (
        True,
        25,
        "6-12",
        15 / 101,
        0,
        0,
        pytest.approx(9.35),
        0.0,
        "prepaid",
    )


def test_encoder_uses_code_point_order_and_population_stddev(spark):
    column_types = {KEY: "string", CITY: "string", TENURE: "int", FEE: "double"}
    train_rows = [
        ("A", "\U0001f3dd", 0, 0.1),
        ("B", "～", 6, 0.1),
        ("C", "", 12, 0.1),
        ("D", None, None, None),
    ]
    train_df = frame(
        spark, [dict(zip(column_types, row)) for row in train_rows], column_types
    )
    vocabulary_df = fit_vocabulary(train_df, [CITY])
    scaler_df = fit_scaler(train_df, [TENURE, FEE])
    encoder = Encoder.from_tables(vocabulary_df, scaler_df, [CITY, TENURE, FEE])
    unseen_df = frame(
        spark, [dict(zip(column_types, ("E", "Denpasar", 6, 2.1)))], column_types
    )
    assert sorted(
        map(tuple, encoder.transform(train_df.union(unseen_df)).collect())
    ) == [
        ("A", 2, pytest.approx(-6 / math.sqrt(24)), 0.0),
        ("B", 1, 0.0, 0.0),
        ("C", 0, pytest.approx(6 / math.sqrt(24)), 0.0),
        ("D", 0, None, None),
        ("E", 0, 0.0, 2.0),
    ]


def test_error_lists_missing_columns(spark, raw):
    with pytest.raises(InvalidInputError, match="the raw table: kota, paket"):
        clean_customers(raw.drop(CITY, PLAN))
    with pytest.raises(InvalidInputError, match="the requests: kuota"):
        add_form_features(
            frame(spark, [request(1)], schema.REQUEST_TYPES).drop("kuota")
        )
