"""Test a corpus query run through the CLI against its reference SQL."""

from keepline.llm.__main__ import main
from keepline.llm.queries_sql import SUBSTRING_DEDUP
from keepline.sources.storage import read_table
from tests.comparing import assert_same_rows, run_sql


def test_published_result_matches_sql(spark, medium_tables, tmp_path):
    assert (
        main(
            ["substring_dedup", "--tables", medium_tables, "--output", str(tmp_path)],
            spark,
        )
        == 0
    )
    assert_same_rows(
        read_table(spark, str(tmp_path)), run_sql(SUBSTRING_DEDUP, medium_tables)
    )


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(
            ["simhash_groups", "--tables", str(tmp_path), "--output", str(tmp_path)],
            spark,
        )
        == 1
    )
    assert "Cannot find the table documents" in capsys.readouterr().err
