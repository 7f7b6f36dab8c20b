"""End-to-end job tests covering the CLI, file I/O, interrupted runs and missing inputs."""

import logging
from pathlib import Path

import pytest

from keepline.cli import main
from keepline.errors import InvalidInputError, MissingInputError
from keepline.model.boosting import TrainingSettings
from keepline.model.churn_model import MODEL_ARTIFACTS, ChurnModel
from keepline.operators.cleaning import clean_customers
from keepline.plans import ingest
from keepline.plans.clean import run_cleaning
from keepline.plans.features import read_features, run_features
from keepline.plans.metrics import load_metrics
from keepline.plans.profile import PROFILE_TABLES
from keepline.plans.score import score_base, score_forms
from keepline.plans.train import run_training
from keepline.queries import tables
from keepline.queries.features_sql import VALIDATED_REQUESTS
from keepline.queries.preparation_sql import (
    CLEAN_SUBSCRIBERS,
    CLEANING_AUDIT,
    INGEST_EXPORT_FILES,
)
from keepline.queries.training import refresh_from_exports
from keepline.schema import (
    CLEAN_TYPES,
    FORM_TYPES,
    KEY,
    LINE_TYPES,
    PROBABILITY,
    RAW_TYPES,
    RECORD_TYPES,
    to_ddl,
)
from keepline.sources import scratch
from keepline.sources.csv_files import read_csv
from keepline.sources.storage import resolve_input_path, publishing, read_table
from keepline.streaming.requests import read_latest_risk
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import csv_line, export_lines, frame, make_subscriber

TINY_MODEL = TrainingSettings(trees=2, max_depth=2)
STAGES = ("raw", "clean", "features", "model", "scores")


def _write_exports(export_dir: Path, subscriber_ids: range) -> str:
    export_dir.mkdir(exist_ok=True)
    # The last line is deliberately malformed so that it is quarantined.
    lines = [
        ",".join(RECORD_TYPES),
        *(csv_line(make_subscriber(i)) for i in subscriber_ids),
        "cut,short",
    ]
    (export_dir / f"from-{subscriber_ids.start}.csv").write_text("\n".join(lines))
    return str(export_dir)


def test_cli_runs_pipeline_end_to_end(spark, awkward_tables, tmp_path, capsys):
    def run(command: str) -> None:
        assert main(command.replace("@", f"{tmp_path}/").split(), spark) == 0

    def list_tables(name: str) -> set[str]:
        output_dir = Path(
            resolve_input_path(spark, str(tmp_path / name), name).removeprefix("file:")
        )
        return {entry.name for entry in output_dir.iterdir() if entry.is_dir()}

    _write_exports(tmp_path / "exports", range(200))
    run("ingest --exports @exports --raw @raw --quarantine @quarantine")
    run("profile --raw @raw --output @profile")
    run("clean --raw @raw --clean @clean --csv @csv")
    run("features --clean @clean --features @features --csv @features-csv")
    run(
        "study --features @features --model @model --output @study --trees 2 --max-depth 2 --promo-cost 7"
    )
    run("train --features @features --model @model --trees 3 --max-depth 1 --folds 2")
    run("score --clean @clean --model @model --scores @scores")
    run("explain --clean @clean --model @model --output @explained")
    run("audiences --clean @clean --scores @scores --output @audiences")
    run(
        f"stream-latest-risk --requests {awkward_tables}/form_requests.parquet --model @model --output @latest"
    )
    run("snapshot latest-risk --stream @latest --output @risks")
    run(f"query duplicate_count --tables {awkward_tables}")
    run(f"query top_risk_customers --tables {awkward_tables} --count 7 --output @top")

    assert "repeated_ids" in capsys.readouterr().out
    quarantined_rows = read_table(spark, str(tmp_path / "quarantine")).collect()
    assert list(map(tuple, quarantined_rows)) == [
        (202, "from-0.csv", 202, "cut,short", "bad_shape")
    ]
    exported_df = read_csv(spark, str(tmp_path / "csv"), to_ddl(CLEAN_TYPES))
    assert_same_rows(exported_df, read_table(spark, str(tmp_path / "clean")))
    features_df = read_features(spark, str(tmp_path / "features")).table
    assert_same_rows(
        read_csv(
            spark, str(tmp_path / "features-csv"), to_ddl(dict(features_df.dtypes))
        ),
        features_df,
    )
    assert len(ChurnModel.load(spark, str(tmp_path / "model")).ensemble.trees) == 3
    metrics = load_metrics(spark, str(tmp_path / "model"))
    assert dict(metrics["summary"].collect())["n_test"] == 40
    assert not any(KEY in df.columns for df in metrics.values())
    assert list_tables("model") == {*MODEL_ARTIFACTS, *metrics}
    assert {"cross_validation", "importance", "sides", "settings"} <= set(metrics)
    assert list_tables("study") == set(
        "scored_test thresholds precision_recall shapley_summary shapley_waterfall tiers tier_order impact".split()
    )
    assert read_table(spark, str(tmp_path / "scores")).count() == 200
    assert len(list_tables("audiences")) == 4
    assert list_tables("profile") == set(PROFILE_TABLES)
    assert read_table(spark, str(tmp_path / "top")).count() == 7
    assert_same_rows(
        read_table(spark, str(tmp_path / "risks")),
        read_latest_risk(spark, str(tmp_path / "latest")),
    )
    shap_df = spark.read.parquet(
        f"{resolve_input_path(spark, str(tmp_path / 'explained'), 'explanations')}/shapley_values"
    )
    assert_same_rows(
        shap_df.select(KEY, "margin"),
        read_table(spark, str(tmp_path / "scores")).select(KEY, "margin"),
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("", "stream-alerts"),
        ("query", "exactly 2% of"),
        ("query boosting_progress", "--learning-rate"),
    ],
)
def test_help_lists_jobs_queries_and_settings(capsys, command, shown):
    with pytest.raises(SystemExit):
        main([*command.split(), "--help"])
    assert shown in " ".join(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("ingest --exports @ --raw @ --quarantine @", "Cannot find the export files"),
        ("profile --raw @ --output @", "Run the ingest stage first"),
        ("clean --raw @ --clean @", "Run the ingest stage first"),
        ("features --clean @ --features @", "Run the clean stage first"),
        ("explore --clean @ --output @", "Run the clean stage first"),
        ("train --features @ --model @", "Run the features stage first"),
        (
            "stream-answers --requests @ --model @ --output @",
            "Run the train stage first",
        ),
        ("refresh --exports @ --output @", "Cannot find the exports"),
    ],
)
def test_cli_reports_missing_input(spark, tmp_path, capsys, command, message):
    assert main(command.replace("@", str(tmp_path / "absent")).split(), spark) == 1
    assert message in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_error_lists_missing_model_artifacts_or_metrics(spark, tmp_path):
    with publishing(spark, str(tmp_path)) as model_dir:
        spark.range(1).write.parquet(f"{model_dir}/vocabulary")
    with pytest.raises(
        MissingInputError,
        match=r"find the scaler \(scaler\), the feature order .*, the trees",
    ):
        ChurnModel.load(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="the metrics"):
        load_metrics(spark, str(tmp_path / "absent"))


def test_cleaning_and_feature_jobs_report_audit_results(
    spark, awkward_tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "keepline")
    result = run_cleaning(
        spark, f"{awkward_tables}/subscribers.parquet", str(tmp_path / "clean")
    )
    run_features(spark, str(tmp_path / "clean"), str(tmp_path / "features"))
    assert result.audit == pytest.approx(
        run_sql(CLEANING_AUDIT, awkward_tables).to_pylist()[0]
    )
    for message in (
        "repeated rows removed",
        "fees capped",
        "still missing",
        "Nulls in the feature table",
    ):
        assert message in caplog.text


def test_rejected_forms_preserve_submitted_values(spark, awkward_tables, tmp_path):
    forms_df = tables.read(spark, awkward_tables, "form_requests")
    model = ChurnModel.load(spark, awkward_tables)
    expected_sql = f"SELECT request_id, customer_id, violations, {', '.join(FORM_TYPES)} FROM ({VALIDATED_REQUESTS})"
    rejected_df = score_forms(forms_df, model, str(tmp_path)).rejected
    assert_same_rows(
        rejected_df, run_sql(f"{expected_sql} WHERE violations <> ''", awkward_tables)
    )


def test_ingest_writes_each_line_once_without_staging(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        scratch,
        "shared_folder",
        lambda _: pytest.fail("The lines were stored on the way."),
    )
    lines_df = tables.read(spark, awkward_tables, "export_lines")
    raw_df, quarantine_df = ingest.ingest_exports(
        lines_df, str(tmp_path / "raw"), str(tmp_path / "quarantine")
    )
    written_df = raw_df.selectExpr("ingest_seq AS line_id", "'ok' AS status").union(
        quarantine_df.select("line_id", "status")
    )
    assert_same_rows(
        written_df,
        run_sql(f"SELECT line_id, status FROM ({INGEST_EXPORT_FILES})", awkward_tables),
    )


def test_merge_is_retryable_and_idempotent(spark, tmp_path, monkeypatch):
    customers_path = str(tmp_path / "customers")
    quarantine_path = str(tmp_path / "quarantine")
    records = [
        make_subscriber(1, usia=99),
        make_subscriber(3, usia=30),
        make_subscriber(3, usia=31),
    ]
    lines_df = frame(
        spark, export_lines([*map(csv_line, records), "made-up junk"]), LINE_TYPES
    )
    raw_df = frame(
        spark, [make_subscriber(1, usia=None), make_subscriber(2, usia=20)], RAW_TYPES
    )

    def read_ages():
        return sorted(
            map(
                tuple,
                ingest.read_customers(spark, customers_path)
                .select(KEY, "usia", "origin")
                .collect(),
            )
        )

    with pytest.raises(MissingInputError, match="customer table"):
        ingest.merge_exports(lines_df, customers_path, quarantine_path)
    ingest.store_customers(raw_df, customers_path)
    existing_rows = [("CUST-00001", None, "stored"), ("CUST-00002", 20, "stored")]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        failing_predicate = "isnull(raise_error('made-up outage'))"
        patch.setattr(
            ingest,
            "new_customers",
            lambda records_df, existing_df: records_df.filter(failing_predicate),
        )
        ingest.merge_exports(lines_df, customers_path, quarantine_path)
    assert read_ages() == existing_rows

    assert ingest.merge_exports(lines_df, customers_path, quarantine_path) == (1, 2, 1)
    assert ingest.merge_exports(lines_df, customers_path, quarantine_path) == (0, 3, 1)
    assert read_ages() == [*existing_rows, ("CUST-00003", 30, "export")]
    ingest.publish_as_raw(
        ingest.read_customers(spark, customers_path), str(tmp_path / "raw")
    )
    assert (
        run_cleaning(spark, str(tmp_path / "raw"), str(tmp_path / "clean")).audit[
            "rows_after"
        ]
        == 3
    )
    with pytest.raises(InvalidInputError, match="have been merged"):
        ingest.store_customers(raw_df, customers_path)


def test_quarantine_stores_rejected_lines_once_across_merges(spark, tmp_path):
    customers_path = str(tmp_path / "customers")
    quarantine_path = str(tmp_path / "quarantine")
    ingest.store_customers(
        frame(spark, [make_subscriber(1)], RAW_TYPES), customers_path
    )
    # Deliberately malformed lines; some share a file name and line number across the two batches.
    first_df, second_df = (
        frame(spark, export_lines(lines), LINE_TYPES)
        for lines in (["junk", "junk"], ["other junk"])
    )
    assert [
        ingest.merge_exports(df, customers_path, quarantine_path).rejected
        for df in (first_df, second_df, first_df)
    ] == [2, 1, 2]
    quarantine_df = ingest.read_merge_quarantine(spark, quarantine_path).select(
        "line_no", "line_text"
    )
    assert sorted(quarantine_df.collect()) == [
        (2, "junk"),
        (2, "other junk"),
        (3, "junk"),
    ]


def test_scoring_warns_about_replaced_values(spark, awkward_tables, tmp_path, caplog):
    rows = [
        make_subscriber(1, kota="Atlantis", tenure_bulan=80),
        make_subscriber(2, kota=None),
        make_subscriber(3, kota="it's"),
    ]
    clean_df = clean_customers(frame(spark, rows, RAW_TYPES))
    assert (
        score_base(
            clean_df, ChurnModel.load(spark, awkward_tables), str(tmp_path)
        ).scores.count()
        == 3
    )
    assert "kota of 2 customers was taken as" in caplog.text
    assert (
        "tenure_group of 1 customers was taken as '0-6' (outside_bands)" in caplog.text
    )


def test_jobs_called_from_python_clean_up_scratch_tables(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_CHECKPOINT_BYTES", -1)
    scratch_dir = Path(scratch.shared_folder(spark))
    initial_entries = set(scratch_dir.iterdir())
    lines_df = tables.read(spark, awkward_tables, "export_lines")
    ingest.ingest_exports(lines_df, str(tmp_path / "raw"), str(tmp_path / "quarantine"))
    run_cleaning(spark, str(tmp_path / "raw"), str(tmp_path / "clean"))
    run_features(spark, str(tmp_path / "clean"), str(tmp_path / "features"))
    result = run_training(
        spark,
        str(tmp_path / "features"),
        str(tmp_path / "model"),
        TINY_MODEL,
        cross_validate=False,
    )
    assert set(scratch_dir.iterdir()) == initial_entries
    assert result.scored.filter(f"{PROBABILITY} > 0").count() > 100


def test_refresh_cleans_and_splits_only_exported_rows(spark, awkward_tables):
    scores_df = refresh_from_exports(spark, awkward_tables, TINY_MODEL)
    raw_cte = f"WITH subscribers AS (SELECT line_id AS ingest_seq, * FROM ({INGEST_EXPORT_FILES}) WHERE status = 'ok')"
    clean_columns = scores_df.columns[:5]
    expected = run_sql(
        f"{raw_cte} SELECT {', '.join(clean_columns)} FROM ({CLEAN_SUBSCRIBERS})",
        awkward_tables,
    )
    assert_same_rows(scores_df.select(clean_columns), expected)
    rows = scores_df.collect()
    assert all(
        0 < row[PROBABILITY] < 1
        and (row.split == "unlabelled") == (row.churn not in (0, 1))
        for row in rows
    )
    assert sum(row.split == "test" for row in rows) == -(
        -sum(row.churn in (0, 1) for row in rows) // 5
    )
