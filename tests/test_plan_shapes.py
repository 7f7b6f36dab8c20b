"""Properties of the physical plans that the jobs rely on to work at scale."""

import re

import pytest

from keepline.model.churn_model import ChurnModel
from keepline.operators import encoding, lookup
from keepline.operators.cleaning import clean_with_audit
from keepline.operators.requests import build_response_records
from keepline.queries import (
    evaluation,
    exploration,
    retention,
    scoring,
    tables,
    training,
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


def test_duplicate_keys_are_reduced_before_shuffle(spark, small_tables):
    after_shuffle, before_shuffle = get_physical_plan(
        tables.customers(spark, small_tables)
    ).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert re.search("WindowGroupLimit .* Final", after_shuffle)


@pytest.mark.usefixtures("as_if_large")
class TestLargeTable:
    def test_deduplication_and_split_avoid_shuffle(self, spark, small_tables):
        plan = get_physical_plan(training.stratified_split(spark, small_tables))
        assert re.search("BroadcastHashJoin .* LeftAnti", plan)
        assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]

    def test_duplicate_keys_over_size_limit_are_not_broadcast(
        self, spark, small_tables, monkeypatch
    ):
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 100)
        plan = get_physical_plan(tables.customers(spark, small_tables))
        assert "Broadcast" not in plan and "WindowGroupLimit" in plan


def test_filtering_by_split_hashes_each_key_once(spark, small_tables):
    assert (
        get_physical_plan(
            training.stratified_split(spark, small_tables).filter("split = 'train'")
        ).count("xxhash64")
        == 1
    )


def test_scan_prunes_unused_columns(spark, small_tables):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>",
        get_physical_plan(exploration.churn_by_tenure_band(spark, small_tables)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "ingest_seq",
        "customer_id",
        "tenure_bulan",
        "churn",
    ]


def test_clean_table_is_deduplicated_once_and_materializes_only_required_columns(
    spark, small_tables
):
    plan = get_physical_plan(exploration.kpi_summary(spark, small_tables))
    (scan_columns,) = re.findall(r"Scan ExistingRDD\[(.*)]", plan)
    assert re.findall(r"(\w+)#", scan_columns) == [
        "customer_id",
        "tenure_bulan",
        "biaya_bulanan",
        "churn",
    ]
    assert "Window" not in plan


def test_cleaning_job_does_not_deduplicate_again_after_fitting(spark, small_tables):
    cleaned_df, _ = clean_with_audit(tables.raw(spark, small_tables))
    assert not re.search("Window|Exchange", get_physical_plan(cleaned_df))


def test_filters_are_pushed_down_to_scan(spark, small_tables):
    confusion_plan = get_physical_plan(evaluation.confusion_counts(spark, small_tables))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(score,1.0\)", confusion_plan)
    search_plan = get_physical_plan(retention.customer_search(spark, small_tables))
    assert re.search(
        r"Filter .*Contains\(lower\(customer_id.*\n.*FileScan .*subscribers",
        search_plan,
    )


def test_customer_join_reuses_deduplication_shuffle(spark, small_tables, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_physical_plan(retention.attach_scores(spark, small_tables)).count(
            "Exchange"
        )
        == 2
    )


def test_risk_tier_labels_are_computed_after_join(spark, small_tables, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    after_join, before_join = get_physical_plan(
        retention.attach_scores(spark, small_tables)
    ).split("SortMergeJoin")
    assert "High Risk" in after_join and "High Risk" not in before_join


@pytest.mark.parametrize(
    "inline_entries", [64, 1], ids=["few categories", "many categories"]
)
def test_scoring_avoids_shuffle_and_evaluates_trees_once(
    spark, small_tables, monkeypatch, inline_entries
):
    monkeypatch.setattr(encoding, "MAX_INLINE_ENTRIES", inline_entries)
    requests_df = tables.read(spark, small_tables, "form_requests")
    model = ChurnModel.load(spark, small_tables)
    plan = get_physical_plan(build_response_records(requests_df, model))
    assert "Exchange" not in plan
    assert plan.count("sum_of_leaves") == 1


def test_top_n_query_avoids_global_sort(spark, small_tables):
    plan = get_physical_plan(retention.top_risk_customers(spark, small_tables))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        exploration.density_curves,
        exploration.filtered_overview,
        exploration.filtered_correlations,
        retention.campaign_calculator,
        scoring.shapley_values,
        scoring.high_risk_drivers,
    ],
)
def test_no_cross_join_row_wise_udf_or_shapley_recomputation(
    spark, awkward_tables, query
):
    plan = get_physical_plan(query(spark, awkward_tables))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert plan.count("shapley_values(") <= 1
    assert plan.count("sum_of_leaves") == (query.__module__ == scoring.__name__)


def test_filtered_correlations_send_each_customer_to_python_once(spark, awkward_tables):
    _, python_input_plan = get_physical_plan(
        exploration.filtered_correlations(spark, awkward_tables)
    ).split("MapInArrow")
    assert not re.search("Generate|Join", python_input_plan)
