"""Tests that random samples and splits have exact sizes, are uniform, and are independent of partitioning."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import desc

from keepline import schema
from keepline.functions.values import seeded_hash
from keepline.operators import sampling
from keepline.operators.cleaning import deduplicate_customers
from keepline.operators.sampling import (
    StratifiedSplitter,
    StratifiedSplit,
    allocate_test_rows,
    churner_weight,
)
from keepline.queries import preparation, scoring, tables, training
from keepline.schema import CITY, KEY, LABEL, PLAN, SATISFACTION, SEQUENCE, USAGE
from keepline.sources.synthetic import generate_customers
from tests.comparing import assert_same_rows
from tests.made_up import EDGE_CASE_STRINGS, frame, make_subscriber, write_tables


def _read_labelled_customers(data_dir):
    deduplicated_pdf = (
        pd.read_parquet(f"{data_dir}/subscribers.parquet")
        .sort_values(SEQUENCE)
        .drop_duplicates(KEY)
    )
    return deduplicated_pdf[deduplicated_pdf[LABEL].isin([0, 1])]


@pytest.fixture(params=["small_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_splitter_matches_full_sort_by_hash(spark):
    strata = [0] * 30_000 + [1] * 7 + [2] + [None] * 5
    rows = [
        {KEY: f"{EDGE_CASE_STRINGS[i % len(EDGE_CASE_STRINGS)]}{i}", "team": team}
        for i, team in enumerate(strata)
    ]
    df = frame(spark, rows, {KEY: "string", "team": "int"}).withColumn(
        "draw", seeded_hash(KEY, 3, "trial")
    )
    split_sizes = {0: [0, 1, 1, 14_998, 0, 15_000], 1: [1, 1, 1, 1, 1, 2], 2: [0, 1, 0]}
    splitter = StratifiedSplitter(df.repartition(5), KEY, 3, "trial", stratum="team")
    assigned_rows = sorted(
        splitter.deal(split_sizes, "part").collect(), key=lambda row: row.draw
    )
    assert splitter.sizes == {0: 30_000, 1: 7, 2: 1}
    assert [row.part for row in assigned_rows if row.team is None] == [None] * 5
    for team, sizes in split_sizes.items():
        expected = [
            split_index for split_index, size in enumerate(sizes) for _ in range(size)
        ]
        assert [row.part for row in assigned_rows if row.team == team] == expected


def test_allocates_test_rows_by_largest_remainder():
    for negatives in range(40):
        for positives in range(0 if negatives else 1, 40):
            total = negatives + positives
            test_size = -(-total // 5)
            (neg_quota, neg_remainder), (pos_quota, pos_remainder) = divmod(
                test_size * negatives, total
            ), divmod(test_size * positives, total)
            unallocated = test_size - neg_quota - pos_quota
            expected = (
                {0: neg_quota + unallocated, 1: pos_quota}
                if neg_remainder >= pos_remainder
                else {0: neg_quota, 1: pos_quota + unallocated}
            )
            assert allocate_test_rows({0: negatives, 1: positives}) == expected


def test_split_sizes_are_exact(spark, folder):
    customers_pdf = _read_labelled_customers(folder)
    class_sizes = Counter({0: 0, 1: 0, **Counter(customers_pdf[LABEL])})
    quotas = allocate_test_rows(class_sizes)
    rows = training.stratified_split(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        zip(customers_pdf[KEY], customers_pdf[LABEL])
    )
    assert Counter(row.churn for row in rows if row.split == "test") == Counter(quotas)
    assert all(
        (row.class_rows, row.class_test_rows)
        == (class_sizes[row.churn], quotas[row.churn])
        for row in rows
    )
    split_sizes = {
        row.split: row.customers
        for row in training.split_summary(spark, folder).collect()
    }
    assert split_sizes == Counter(row.split for row in rows)
    assert split_sizes.get("test", 0) == math.ceil(len(customers_pdf) / 5)


def test_fold_sizes_per_class_differ_by_at_most_one(spark, folder):
    rows = training.stratified_folds(spark, folder).collect()
    assert sorted(row.customer_id for row in rows) == sorted(
        _read_labelled_customers(folder)[KEY]
    )
    counts = Counter((row.churn, row.fold) for row in rows)
    for label, class_rows in {(row.churn, row.class_rows) for row in rows}:
        fold_sizes = [counts[label, fold] for fold in range(1, 6)]
        assert sum(fold_sizes) == class_rows and max(fold_sizes) - min(fold_sizes) <= 1


def test_weights_balance_the_classes(spark, folder):
    weight_totals = Counter()
    for row in training.class_weights(spark, folder).collect():
        weight_totals[row.churn] += row.weight
    assert (
        weight_totals[0]
        == (_read_labelled_customers(folder)[LABEL] == 0).sum()
        == pytest.approx(weight_totals[1])
    )
    assert churner_weight({0: 0, 1: 4}) == churner_weight({0: 4, 1: 0}) == 1


def test_splits_and_folds_are_uniform_and_independent(spark, medium_tables):
    split_pdf = (
        StratifiedSplit(tables.customers(spark, medium_tables))
        .rows.toArrow()
        .to_pandas()
    )
    for group_key in (CITY, PLAN, pd.qcut(split_pdf[SEQUENCE], 4, labels=False)):
        for _, group in split_pdf.groupby(group_key):
            if len(group) >= 2_500:
                assert 0.16 <= (group.split == "test").mean() <= 0.24
                assert group.fold.value_counts(normalize=True).between(0.16, 0.24).all()
    assert (
        split_pdf[split_pdf.split == "test"]
        .fold.value_counts(normalize=True)
        .between(0.19, 0.21)
        .all()
    )


def test_split_depends_on_seed_but_not_partitioning(spark, small_tables):
    customers_df = tables.customers(spark, small_tables).select(KEY, LABEL)
    split_df = StratifiedSplit(customers_df).rows
    assert StratifiedSplit(customers_df, seed=1).rows.exceptAll(split_df).count() > 500
    assert_same_rows(
        StratifiedSplit(
            customers_df.repartition(5).sortWithinPartitions(desc(KEY))
        ).rows,
        split_df,
    )


def test_injects_exact_null_and_duplicate_counts_without_other_changes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"subscribers": [make_subscriber(i) for i in range(1_030)]}
    )
    original_by_seq = {
        row.ingest_seq: row for row in tables.raw(spark, data_dir).collect()
    }

    rows_with_nulls = preparation.inject_nulls(spark, data_dir).collect()
    changes = [
        (name, row[name])
        for row in rows_with_nulls
        for name in schema.RAW_TYPES
        if row[name] != original_by_seq[row[0]][name]
    ]
    assert len(rows_with_nulls) == 1_030
    assert Counter(changes) == {(SATISFACTION, None): 20, (USAGE, None): 15}

    rows_with_duplicates = sorted(
        preparation.append_duplicates(spark, data_dir).collect()
    )
    duplicates = {row[1:] for row in rows_with_duplicates[1_030:]}
    assert rows_with_duplicates[:1_030] == sorted(original_by_seq.values())
    assert [row.ingest_seq for row in rows_with_duplicates] == list(range(1_040))
    assert len(duplicates) == 10 and duplicates <= {
        original_by_seq[i][1:] for i in range(1_025)
    }


def test_injected_nulls_replace_only_non_missing_values(spark, tmp_path):
    satisfaction_values = [None, math.nan, 3.0, 4.0]
    rows = [
        make_subscriber(i, **{SATISFACTION: satisfaction_values[i % 4], USAGE: None})
        for i in range(1_000)
    ]
    rows[0][USAGE] = 1.0
    rows_with_nulls = preparation.inject_nulls(
        spark, write_tables(tmp_path, {"subscribers": rows})
    ).collect()
    assert sum(row[SATISFACTION] is None for row in rows_with_nulls) == 250 + 20
    assert sum(row[SATISFACTION] in (3.0, 4.0) for row in rows_with_nulls) == 500 - 20
    assert all(row[USAGE] is None for row in rows_with_nulls)


def test_subdividing_large_buckets_does_not_change_split(
    spark, medium_tables, monkeypatch
):
    customers_df = tables.customers(spark, medium_tables, [LABEL])
    expected_df = StratifiedSplit(customers_df).rows
    monkeypatch.setattr(sampling, "BUCKET_BITS", 3)
    monkeypatch.setattr(sampling, "MAX_SORTED_TICKETS", 40)
    assert_same_rows(StratifiedSplit(customers_df).rows, expected_df)


def test_stratified_sample_has_exact_size_and_includes_every_stratum(spark):
    df = spark.range(1_001).selectExpr(
        f"string(id) AS {KEY}", "int(id >= 800) + int(id = 1000) AS kind"
    )
    assert Counter(
        row.kind for row in sampling.stratified_sample(df, 103, "kind").collect()
    ) == {0: 81, 1: 21, 2: 1}


def test_bernoulli_label_rates_match_rule_score(spark, medium_tables):
    sampled_pdf = scoring.bernoulli_label(spark, medium_tables).toArrow().to_pandas()
    for score, labels in sampled_pdf.groupby("score").drawn_churn:
        assert abs(labels.mean() - score) <= 4.5 * math.sqrt(
            score * (1 - score) / len(labels)
        )


def test_generated_customers_have_expected_distributions_and_defects(spark):
    raw_df = generate_customers(spark)
    assert raw_df.dtypes == list(schema.RAW_TYPES.items())
    assert raw_df.count() == raw_df.select(SEQUENCE).distinct().count() == 7_010
    assert raw_df.drop(SEQUENCE).distinct().count() == 7_000
    customers_pdf = deduplicate_customers(raw_df).toArrow().to_pandas()
    assert customers_pdf.isna().sum().loc[
        lambda null_counts: null_counts > 0
    ].to_dict() == {SATISFACTION: 140, USAGE: 105}
    expected_means = {
        LABEL: 0.1537,
        schema.FEE: 150,
        USAGE: 15,
        schema.COMPLAINTS: 0.8,
        schema.LOGINS: 8,
        schema.AGE: 41,
    }
    for name, mean in expected_means.items():
        assert abs(customers_pdf[name].mean() - mean) < 4 * customers_pdf[name].sem()
    assert customers_pdf[schema.FEE].std() == pytest.approx(30 * math.sqrt(5), rel=0.05)
    assert (customers_pdf[CITY] == "Jakarta").mean() == pytest.approx(0.25, abs=0.02)
    assert (customers_pdf[schema.TENURE].min(), customers_pdf[schema.TENURE].max()) == (
        0,
        71,
    )
