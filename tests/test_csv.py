"""Tests for reading and writing CSV. All lines are synthetic, and many are deliberately corrupted."""

import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from keepline.errors import MissingInputError
from keepline.operators.exports import accepted_records, validate_lines
from keepline.schema import CITY, LINE_TYPES, RECORD_TYPES, to_ddl
from keepline.sources.csv_files import read_csv, write_csv
from keepline.sources.export_files import read_export_files
from tests.made_up import (
    INF,
    csv_line,
    generate_corrupted_lines,
    export_lines,
    frame,
    make_subscriber,
)


def _reference_split_line(line):
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def _reference_validate_line(line):
    fields = _reference_split_line(line)
    if fields is None or len(fields) != len(RECORD_TYPES):
        return "bad_shape", None
    values = []
    for text, dtype in zip(fields, RECORD_TYPES.values()):
        if text and dtype != "string":
            parts = text.removeprefix("-").split(".", 1 if dtype == "double" else 0)
            if len(parts[0]) > 9 or not all(
                part.isascii() and part.isdigit() for part in parts
            ):
                return "bad_number", None
        values.append(
            {"string": str, "int": int, "double": float}[dtype](text) if text else None
        )
    return ("ok", tuple(values)) if values[0] else ("no_key", None)


def test_line_validation_matches_reference_parser(spark):
    long_line = csv_line(
        make_subscriber(1, **{CITY: 'a "long", winding road ' * 20_000})
    )
    lines = export_lines(
        [
            *generate_corrupted_lines(random.Random(3), 5_000),
            long_line,
            long_line[:-200],
        ]
    )
    data_lines = [line for line in lines if line["line_no"] > 1 and line["line_text"]]
    expected = {
        line["line_id"]: _reference_validate_line(line["line_text"])
        for line in data_lines
    }
    lines_df = frame(spark, lines, LINE_TYPES)

    statuses = dict(validate_lines(lines_df).select("line_id", "status").collect())
    assert statuses == {line_id: status for line_id, (status, _) in expected.items()}
    assert set(statuses.values()) == {"ok", "bad_shape", "bad_number", "no_key"}
    records = {
        row.line_id: tuple(row[2:])
        for row in accepted_records(validate_lines(lines_df)).collect()
    }
    assert records == {
        line_id: values for line_id, (_, values) in expected.items() if values
    }


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    rng = random.Random(4)
    alphabet = ['"', ",", "\\", "\n", "\r", "\r\n", " ", "\t", "#"]
    alphabet += ["\0", "\ufeff", "\u2028", "é", "\U0001f3dd", "a", "first"]

    def random_text():
        return "".join(rng.choices(alphabet, k=rng.randint(0, 4))) or None

    numbers = [None, INF, -INF, 5e-324, 1.7976931348623157e308, 0.1 + 0.2, -1e-7]
    rows = [
        {
            "first": random_text(),
            "id": i,
            "number": rng.choice(numbers),
            "last": random_text(),
        }
        for i in range(4_000)
    ]
    rows.append({"first": "x" * 3_000_000, "id": 4_000, "number": 1.0, "last": None})
    column_types = {
        "first": "string",
        "id": "bigint",
        "number": "double",
        "last": "string",
    }
    write_csv(
        frame(spark, rows, column_types).repartition(3),
        str(tmp_path / "new" / "folder"),
    )
    assert (
        read_csv(spark, str(tmp_path / "new" / "folder"), to_ddl(column_types))
        .orderBy("id")
        .toArrow()
        .to_pylist()
        == rows
    )


def test_write_csv_overwrites_previous_export(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path))
    output_dir = write_csv(spark.range(2, numPartitions=1), str(tmp_path))
    assert read_csv(spark, str(tmp_path), "id bigint").count() == 2
    assert [file.read_text() for file in Path(output_dir).glob("*.csv")] == [
        "id\n0\n1\n"
    ]


def test_read_fails_on_header_mismatch_or_missing_directory(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        read_csv(spark, str(tmp_path), "a int, b int").collect()
    with pytest.raises(MissingInputError, match="the CSV files"):
        read_csv(spark, str(tmp_path / "absent"), "a int")
    with pytest.raises(MissingInputError, match="the export files"):
        read_export_files(spark, str(tmp_path / "absent"))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "a.csv": [f"a{i}" * (i % 4) for i in range(1, 400)],
        "b 2+é.csv": ["alone"],
        "c.csv": ["x", "", "y"] * 200,
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(
            ("\r\n" if name == "c.csv" else "\n").join(lines).encode()
        )
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    df = read_export_files(spark, str(tmp_path))
    assert df.dtypes == list(LINE_TYPES.items())
    assert sorted(map(tuple, df.collect())) == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]
