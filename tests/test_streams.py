"""Tests that streaming results match batch results regardless of arrival order, crashes and restarts."""

import itertools
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr
from pyspark.sql.streaming import StreamingQuery

from keepline.errors import MissingInputError
from keepline.model.churn_model import ChurnModel
from keepline.operators.requests import (
    RESPONSE_TYPES,
    build_response_records,
    deduplicate_requests,
    deduplicate_within_batches,
)
from keepline.queries import streams, streams_sql, tables
from keepline.queries.preparation_sql import INGEST_EXPORT_FILES
from keepline.schema import (
    KEY,
    PROBABILITY,
    RECORD_TYPES,
    REQUEST,
    REQUEST_TYPES,
    SEGMENT,
)
from keepline.streaming import exports, requests
from keepline.streaming.running import STATE_STORE_SETTINGS
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_arrow_table, csv_line, request, make_subscriber


def _deliver_in_batches(table_path: str, input_dir: Path):
    """Write the table's rows to four files in random order, yielding after every second file."""
    table = pq.read_table(table_path)
    shuffled_indices = random.Random(9).sample(range(table.num_rows), table.num_rows)
    input_dir.mkdir()
    for part in range(4):
        pq.write_table(
            table.take(shuffled_indices[part::4]), input_dir / f"{part}.parquet"
        )
        if part % 2:
            yield


def _delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(commit.name)
        for commit in (job_dir / "checkpoint" / "commits").glob("[0-9]*")
    )
    for commit_file in (job_dir / "checkpoint" / "commits").glob(f"*{last_batch_id}*"):
        commit_file.unlink()


def _get_last_batch_plan(query: StreamingQuery) -> str:
    """Wait for the query to finish and return the physical plan of its last micro-batch."""
    query.awaitTermination()
    return query._jsq.explainInternal(False)


def _get_request_shuffle_columns(plan: str) -> set[str]:
    """Return the input columns of the shuffle on request ID."""
    (projection,) = re.findall(
        rf"Exchange hashpartitioning\({REQUEST}.*\n.*Project \[(.*)]", plan
    )
    return set(re.findall(r"(?:^|, | AS )(\w+)#\d+L?(?=, |$)", projection))


def _write_edge_case_requests(spark: SparkSession, input_dir: Path) -> DataFrame:
    """Write requests with missing or invalid fields, twice in each of two files, and return a stream over them."""
    null_fields = dict.fromkeys(set(REQUEST_TYPES) - {REQUEST, "received_at"})
    rows = [
        request(1),
        request(2, customer_id=None),
        request(3, requested_at=None),
        request(4, kota="", biaya_bulanan=float("nan")),
        request(5, **null_fields),
        request(6) | {REQUEST: None},
    ]
    input_dir.mkdir()
    for part in range(2):
        pq.write_table(
            make_arrow_table(rows * 2, REQUEST_TYPES), input_dir / f"{part}.parquet"
        )
    return requests.stream_requests(spark, str(input_dir), files_per_batch=1)


@pytest.mark.parametrize(
    ("start", "read", "sql"),
    [
        (
            requests.start_answers,
            requests.read_answers,
            streams_sql.SCORE_REQUEST_STREAM,
        ),
        (
            requests.start_latest_risk,
            requests.read_latest_risk,
            streams_sql.LATEST_RISK_STREAM,
        ),
        (
            requests.start_daily_counts,
            requests.read_daily_counts,
            streams_sql.DAILY_RISK_COUNTS_STREAM,
        ),
        (requests.start_alerts, requests.read_alerts, streams_sql.EARLY_WARNING_STREAM),
    ],
    ids=["answers", "latest risk", "daily counts", "alerts"],
)
def test_request_streams_are_idempotent_on_batch_replay(
    spark, awkward_tables, tmp_path, start, read, sql
):
    static_input = (
        tables.clean if start is requests.start_alerts else ChurnModel.load
    )(spark, awkward_tables)
    for _ in _deliver_in_batches(
        f"{awkward_tables}/form_requests.parquet", tmp_path / "inbox"
    ):
        stream_df = requests.stream_requests(
            spark, str(tmp_path / "inbox"), files_per_batch=1
        )
        start(stream_df, static_input, str(tmp_path / "job")).awaitTermination()
        _delete_last_commit(tmp_path / "job")
    start(stream_df, static_input, str(tmp_path / "job")).awaitTermination()
    expected = run_sql(sql, awkward_tables)
    assert_same_rows(
        read(spark, str(tmp_path / "job")).select(expected.column_names), expected
    )
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_SETTINGS)


def test_state_store_is_readable_while_stream_runs(spark, awkward_tables, tmp_path):
    model = ChurnModel.load(spark, awkward_tables)
    job_dir = str(tmp_path / "job")
    assert (
        requests.read_latest_risk(spark, job_dir).collect()
        == requests.read_daily_counts(spark, job_dir).collect()
        == []
    )
    batches = _deliver_in_batches(
        f"{awkward_tables}/form_requests.parquet", tmp_path / "inbox"
    )
    next(batches)
    stream_df = requests.stream_requests(spark, str(tmp_path / "inbox"))
    query = requests.start_latest_risk(stream_df, model, job_dir, every="1 second")
    try:
        query.processAllAvailable()
        partial_count = requests.read_latest_risk(spark.newSession(), job_dir).count()
        next(batches)
        query.processAllAvailable()
        expected = run_sql(streams_sql.LATEST_RISK_STREAM, awkward_tables)
        assert_same_rows(
            requests.read_latest_risk(spark.newSession(), job_dir), expected
        )
        assert 0 < partial_count < len(expected)
    finally:
        query.stop()


def test_duplicate_burst_is_reduced_before_state_store(spark, awkward_tables, tmp_path):
    rows = [request(1)] * 30_000 + [request(2), request(3)]
    pq.write_table(make_arrow_table(rows, REQUEST_TYPES), tmp_path / "flood.parquet")
    model = ChurnModel.load(spark, awkward_tables)
    job_dir = str(tmp_path / "job")
    query = requests.start_answers(
        requests.stream_requests(spark, str(tmp_path / "flood.parquet")), model, job_dir
    )
    query.awaitTermination()
    assert sorted(
        row[REQUEST] for row in requests.read_answers(spark, job_dir).collect()
    ) == [1, 2, 3]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_scoring_udf_runs_once_and_only_response_columns_are_shuffled(
    spark, awkward_tables, tmp_path
):
    stream_df = requests.stream_requests(
        spark, f"{awkward_tables}/form_requests.parquet"
    )
    plan = _get_last_batch_plan(
        requests.start_answers(
            stream_df, ChurnModel.load(spark, awkward_tables), str(tmp_path)
        )
    )
    assert plan.count("ArrowEvalPython") == plan.count("sum_of_leaves") == 1
    assert _get_request_shuffle_columns(plan) == set(RESPONSE_TYPES)


def test_responses_to_duplicated_edge_case_requests_match_batch(
    spark, awkward_tables, tmp_path
):
    model = ChurnModel.load(spark, awkward_tables)
    job_dir = str(tmp_path / "job")
    requests.start_answers(
        _write_edge_case_requests(spark, tmp_path / "inbox"), model, job_dir
    ).awaitTermination()
    expected_df = build_response_records(
        deduplicate_requests(spark.read.parquet(str(tmp_path / "inbox"))), model
    )
    responses = requests.read_answers(spark, job_dir).collect()
    assert sorted(map(repr, responses)) == sorted(map(repr, expected_df.collect()))
    expected_statuses = {
        1: "scored",
        2: "scored",
        3: "scored",
        4: "rejected",
        5: "rejected",
        None: "scored",
    }
    assert {row[REQUEST]: row.status for row in responses} == expected_statuses


def test_daily_counts_do_not_shuffle_form_fields(spark, awkward_tables, tmp_path):
    stream_df = requests.stream_requests(
        spark, f"{awkward_tables}/form_requests.parquet"
    )
    plan = _get_last_batch_plan(
        requests.start_daily_counts(
            stream_df, ChurnModel.load(spark, awkward_tables), str(tmp_path)
        )
    )
    assert plan.count("ArrowEvalPython") == plan.count("sum_of_leaves") == 1
    assert _get_request_shuffle_columns(plan) == {
        REQUEST,
        "request_date",
        "is_late",
        PROBABILITY,
    }


def test_duplicated_edge_case_requests_are_counted_once(
    spark, awkward_tables, tmp_path
):
    model = ChurnModel.load(spark, awkward_tables)
    job_dir = str(tmp_path / "job")
    requests.start_daily_counts(
        _write_edge_case_requests(spark, tmp_path / "inbox"), model, job_dir
    ).awaitTermination()
    responses_df = build_response_records(
        deduplicate_requests(spark.read.parquet(str(tmp_path / "inbox"))), model
    )
    expected_df = (
        responses_df.fillna({SEGMENT: "Rejected"})
        .groupBy(expr("DATE '2026-03-01' AS request_date"), SEGMENT)
        .agg(
            expr("count(*) AS requests"),
            expr("0L AS late_requests"),
            avg(PROBABILITY).alias("avg_probability"),
        )
    )
    daily_counts_df = requests.read_daily_counts(spark, job_dir)
    assert_same_rows(daily_counts_df, expected_df)
    assert sum(row.requests for row in daily_counts_df.collect()) == 6


def test_deduplication_distinguishes_ids_beyond_double_precision(spark):
    ids_df = spark.range(12, numPartitions=1).selectExpr(
        f"IF(id < 2, NULL, {2**60}L + id % 5) AS {REQUEST}"
    )
    assert [row[0] for row in deduplicate_within_batches(ids_df).collect()] == [
        None,
        *(2**60 + offset for offset in (2, 3, 4, 0, 1)),
    ]


def test_export_stream_recovers_from_crashes_between_and_after_table_writes(
    spark, awkward_tables, tmp_path, monkeypatch
):
    original_append = exports._append
    call_counter = itertools.count(1)

    def append_and_crash(*args):
        original_append(*args)
        if next(call_counter) in (3, 7):
            raise OSError("made-up outage")

    monkeypatch.setattr(exports, "_append", append_and_crash)
    list(
        _deliver_in_batches(
            f"{awkward_tables}/export_lines.parquet", tmp_path / "inbox"
        )
    )
    lines_df = exports.stream_export_lines(
        spark, str(tmp_path / "inbox"), files_per_batch=1
    )
    job_dir = str(tmp_path / "job")
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            exports.start_ingest(lines_df, job_dir).awaitTermination()

    exports.start_ingest(lines_df, job_dir).awaitTermination()
    assert_same_rows(
        exports.read_customers(spark, job_dir),
        run_sql(streams_sql.INGEST_EXPORT_STREAM, awkward_tables),
    )
    line_status_sql = f"SELECT export_lines.*, status FROM export_lines JOIN ({INGEST_EXPORT_FILES}) USING (line_id)"
    assert_same_rows(
        exports.read_quarantine(spark, job_dir),
        run_sql(f"{line_status_sql} WHERE status <> 'ok'", awkward_tables),
    )


def test_csv_files_are_numbered_in_arrival_order(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job_dir = str(tmp_path / "job")
    assert exports.read_customers(spark, job_dir).count() == 0
    for file_name, customer_ids in (("z.csv", "AB"), ("a.csv", "BCB")):
        records = [
            csv_line(make_subscriber(i, customer_id=customer_id))
            for i, customer_id in enumerate(customer_ids)
        ]
        (tmp_path / "inbox" / file_name).write_text(
            "\n".join([",".join(RECORD_TYPES), *records, "made-up;junk"])
        )
        exports.start_ingest(
            exports.stream_export_files(spark, str(tmp_path / "inbox")), job_dir
        ).awaitTermination()
    customers = (
        exports.read_customers(spark, job_dir)
        .select(KEY, "file_name", "deliveries")
        .collect()
    )
    assert sorted(map(tuple, customers)) == [
        ("A", "z.csv", 1),
        ("B", "z.csv", 3),
        ("C", "a.csv", 1),
    ]
    assert [
        row[1:3] for row in sorted(exports.read_quarantine(spark, job_dir).collect())
    ] == [("z.csv", 4), ("a.csv", 5)]


def test_stream_fails_to_start_without_model(spark, tmp_path):
    with pytest.raises(
        MissingInputError, match="the encoders, scaler and feature order .*the trees"
    ):
        streams.score_request_stream(spark, str(tmp_path))


def test_empty_stream_produces_no_responses(spark, awkward_tables, tmp_path):
    (tmp_path / "inbox").mkdir()
    model = ChurnModel.load(spark, awkward_tables)
    job_dir = str(tmp_path / "job")
    requests.start_answers(
        requests.stream_requests(spark, str(tmp_path / "inbox")), model, job_dir
    ).awaitTermination()
    assert requests.read_answers(spark, job_dir).count() == 0
