"""Compare every query expressible in SQL with its reference SQL on several datasets."""

import importlib
import importlib.util
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from keepline.queries import all_queries
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()


def _find_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _find_reference_sql(name))}

SIZE_DEPENDENT_QUERIES = """
    clean_subscribers describe_numeric duplicate_rows outlier_report churn_rate_by_dimension box_stats
    engagement_histogram_by_class filtered_overview filtered_correlations category_vocabulary transform_requests
    roc_auc roc_points precision_recall_points auc_by_quarter performance_by_group campaign_audiences
    score_request_stream early_warning_stream score_customer_base kpi_summary survival_curves input_drift_report
    scoring_warnings
""".split()

DEDUPLICATING_QUERIES = "clean_subscribers cleaning_audit class_distribution derive_features customer_search".split()


def _submit_queries(
    spark: SparkSession, data_dir: str, query_names: Sequence[str]
) -> Iterator[dict[str, Future]]:
    """Run the comparisons concurrently, since stage scheduling dominates query time on small tables."""

    def assert_matches_sql(name: str) -> None:
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_sql(REFERENCE_SQL[name], data_dir)
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(assert_matches_sql, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def _get_selected_queries(request: pytest.FixtureRequest) -> list[str]:
    class_items = [item for item in request.session.items if item.cls is request.cls]
    return list(dict.fromkeys(item.callspec.params["name"] for item in class_items))


class TestWithDefaultSizeLimits:
    @pytest.fixture(
        scope="class", params=["small_tables", "awkward_tables", "empty_tables"]
    )
    @classmethod
    def comparisons(cls, spark, request):
        yield from _submit_queries(
            spark,
            request.getfixturevalue(request.param),
            _get_selected_queries(request),
        )

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_query_matches_sql(self, comparisons, name):
        comparisons[name].result()


class TestWithBroadcastDeduplication:
    @pytest.fixture(scope="class", params=["awkward_tables", "empty_tables"])
    @classmethod
    def comparisons(cls, spark, request, as_if_large):
        yield from _submit_queries(
            spark,
            request.getfixturevalue(request.param),
            _get_selected_queries(request),
        )

    @pytest.mark.parametrize("name", DEDUPLICATING_QUERIES)
    def test_query_matches_sql(self, comparisons, name):
        comparisons[name].result()


class TestWithAllSizeLimitsExceeded:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, spark, request, awkward_tables, as_if_huge):
        yield from _submit_queries(
            spark, awkward_tables, _get_selected_queries(request)
        )

    @pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
    def test_query_matches_sql(self, comparisons, name):
        comparisons[name].result()
