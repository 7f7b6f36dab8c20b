"""Tests that ranks, running totals, quartiles and lookup joins give the same results regardless of partitioning."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from keepline.operators import frequencies, lookup, ordering
from keepline.operators.frequencies import ColumnFrequencies
from keepline.operators.lookup import join_lookup
from keepline.operators.ordering import OrderedRows
from tests.made_up import INF, NAN, EDGE_CASE_STRINGS, frame


def _max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("slice_rows", [10_000, 200, 9])
def test_running_totals_match_python_reference(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", slice_rows)
    monkeypatch.setattr(ordering, "MAX_SLICE_ROWS", slice_rows)
    rng = random.Random(1)
    rows = [
        {
            "team": rng.choice(
                ["hot", None, rng.choice(EDGE_CASE_STRINGS), str(i % 90)]
            ),
            "level": rng.choice([0.5, INF, -INF, rng.random()]),
            "name": f"{rng.choice(EDGE_CASE_STRINGS)}{i}",
            "amount": rng.randint(-5, 9),
        }
        for i in range(600)
    ]
    df = frame(
        spark,
        rows,
        {"team": "string", "level": "double", "name": "string", "amount": "bigint"},
    )
    ordered = OrderedRows(df, ["-level", "name"], ["team"])
    actual = ordered.accumulate(
        {"place": "1", "so_far": "amount"}, {"total": "amount"}, {"after": "name"}
    ).collect()

    expected = {}
    for team in {row["team"] for row in rows}:
        team_rows = sorted(
            (row for row in rows if row["team"] == team),
            key=lambda row: (-row["level"], row["name"]),
        )
        running_totals = list(itertools.accumulate(row["amount"] for row in team_rows))
        names = [row["name"] for row in team_rows] + [None]
        expected |= {
            names[i]: (i + 1, running_totals[i], running_totals[-1], names[i + 1])
            for i in range(len(team_rows))
        }
    assert ordered.count == len(actual) == 600
    assert {
        row.name: (row.place, row.so_far, row.total, row.after) for row in actual
    } == expected


def test_skewed_group_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 100)
    ranked_df = OrderedRows(
        spark.range(16_000).selectExpr("id", "'same' AS team"), ["id"], ["team"]
    ).numbered("place")
    correctly_ranked_df = ranked_df.filter("place = id + 1")
    assert correctly_ranked_df.count() == 16_000
    assert _max_partition_size(correctly_ranked_df) < 3_000


def test_small_table_can_use_full_parallelism(spark):
    ranked_df = OrderedRows(spark.range(4_000), ["id"], use_all_tasks=True).numbered(
        "place"
    )
    assert sorted(ranked_df.collect()) == [(i, i + 1) for i in range(4_000)]
    assert _max_partition_size(ranked_df.filter("place > 0")) < 800


def test_long_keys_respect_sample_byte_limit_and_rank_exactly(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 100)
    monkeypatch.setattr(ordering, "MAX_SAMPLE_BYTES", 6_000_000)
    ordered = OrderedRows(
        spark.range(800).selectExpr("id", "repeat('x', 60000) AS team"),
        ["id"],
        ["team"],
    )
    assert ordered._affordable_samples() == 100
    assert ordered.numbered("place").filter("place = id + 1").count() == 800


@pytest.mark.parametrize("buffered", [0, 10_000])
def test_quartiles_match_numpy(spark, monkeypatch, buffered):
    monkeypatch.setattr(frequencies, "MAX_BUFFERED_VALUES", buffered)
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 10)
    rng = random.Random(2)
    columns = {
        "spread": [rng.gauss(0, 1e6) for _ in range(202)],
        "tied": [rng.choice([3.0, 3.0, 3.0, 1.0, rng.random()]) for _ in range(199)],
        "constant": [0.1] * 7,
        "pair": [1.0, 4.0, NAN, INF, -INF],
        "single": [-2.5],
        "nothing": [],
    }
    rows = [
        dict(zip(columns, values))
        for values in itertools.zip_longest(*columns.values())
    ]
    value_counts = ColumnFrequencies.of(
        frame(spark, rows, dict.fromkeys(columns, "double")), list(columns)
    )
    stats = {
        row.column_name: row
        for row in value_counts.with_deviation(value_counts.summary()).collect()
    }

    assert tuple(stats.pop("nothing")) == ("nothing", 0, *[None] * 7)
    assert (
        stats["constant"].mean_value,
        stats["constant"].std_dev,
        stats["single"].std_dev,
    ) == (0.1, 0.0, None)
    for name, row in stats.items():
        values = np.array(columns[name])[np.isfinite(columns[name])]
        assert row.n == len(values)
        assert [row.q1, row.q2, row.q3] == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-12
        )


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(8_000).selectExpr(
        "id", "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'unknown' ELSE 'hot' END AS city"
    )
    lookup_df = frame(
        spark,
        [{"city": "hot", "code": 5}, {"city": "unused", "code": 6}],
        {"city": "string", "code": "int"},
    )
    joined_df = join_lookup(df, lookup_df, "city", spread_by=["id"])
    assert dict(joined_df.groupBy("code").count().collect()) == {5: 7_998, None: 2}
    assert _max_partition_size(joined_df.filter("code = 5")) < 2_400
