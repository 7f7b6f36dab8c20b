"""End-to-end pipeline tests on a synthetic corpus with one case per stage, plus per-stage edge case tests."""

import corpus_pipeline
import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import (
    documents,
    sort_rows,
    junk,
    make_labels_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

QUESTION = prose(500, 30)


def write_tables(spark, data_dir, rows, labels):
    rows_with_metadata = [
        (doc_id, text, None, [None, "web", "web", "books"][(doc_id or 0) % 4])
        for doc_id, text in rows
    ]
    docs_df = documents(spark, rows_with_metadata, ["lang", "source"]).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, labels).write.parquet(f"{data_dir}/labels.parquet")
    documents(spark, [(1, QUESTION)]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def run_pipeline(spark, data_dir, rows, labels):
    write_tables(spark, data_dir, rows, labels)
    return corpus_pipeline.run(spark, str(data_dir)).collect()


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_tables(
        spark,
        data_dir,
        make_edge_case_rows(),
        [(None, 1), (9006, None), (9007, 0), (9007, 1)],
    )
    return str(data_dir)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_in_isolation(spark, odd_tables, name):
    expected_by_stage = {
        "quality_rules": [
            (doc_id, text)
            for doc_id, text in make_edge_case_rows()
            if len((text or "").split()) >= 20
        ],
        "simhash_near_dedup": {
            (doc_id, text)
            for doc_id, text in make_edge_case_rows()
            if text is None or text.strip()
        },
        # A long run of the letter "a" is valid hexadecimal, so it is redacted as a secret.
        "secret_scans": [
            (doc_id, "[SECRET]" if set(text or "") == {"a"} else text)
            for doc_id, text in make_edge_case_rows()
        ],
    }
    docs_df = spark.read.parquet(f"{odd_tables}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_tables)
    if name == "source_mixing":
        result_df = result_df.filter("epoch = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert sort_rows(row[:2] for row in result_df.collect()) == sort_rows(
        expected_by_stage.get(name, make_edge_case_rows())
    )


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [(doc_id, prose(doc_id, 80)) for doc_id in range(120)]
    low_quality_rows = [(200 + index, junk(index, 80)) for index in range(9)]
    # This is a dummy password, not a real credential.
    injected_rows = [(302, f"{prose(302, 80)} password: hunter22")]
    injected_rows += [
        (300, prose(7, 80).lower()),
        (301, f"{prose(301, 80)} {QUESTION}"),
    ]
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in clean_rows + low_quality_rows[:6]
    ]
    mixed_rows = run_pipeline(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + injected_rows + make_edge_case_rows(),
        labels,
    )

    valid_edge_case_rows = {
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if len((text or "").split()) >= 20
    }
    expected = [
        *clean_rows,
        *valid_edge_case_rows,
        (302, f"{prose(302, 80)} password: [SECRET]"),
    ]
    assert sort_rows(row[:2] for row in mixed_rows if row.epoch == 0) == sort_rows(
        expected
    )
    assert sorted(row.position for row in mixed_rows) == list(range(len(mixed_rows)))
    assert all(
        row.n_chars == len(row.text) and row.kept == "not ours" for row in mixed_rows
    )


def test_redaction_preserves_schema(spark, odd_tables):
    docs_df = documents(spark, make_edge_case_rows()[:5])
    assert corpus_pipeline.redact(spark, docs_df, odd_tables).dtypes == docs_df.dtypes


def test_pipeline_handles_empty_corpus_and_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    assert run_pipeline(spark, tmp_path, [], []) == []
    assert spark.conf.getAll == original_conf
