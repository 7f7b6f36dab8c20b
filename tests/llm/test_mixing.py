"""Tests that source mixing matches a sequential reference scheduler and stays close to the target weights."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import batched, combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from keepline.errors import InvalidInputError
from keepline.llm import mixing, pfair, queries
from keepline.llm.documents import full_row_hash
from keepline.llm.mixing import (
    OTHERS,
    mix_documents,
    mix_sources,
    schedule_pfair_period,
    compute_smoothed_weights,
)
from keepline.llm.pfair import WeightTiers
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_documents,
    with_conflicting_columns,
)

WEIGHTS = {"web": 5, "books": 3, OTHERS: 2}


def reference_schedule(weights, n_slots):
    """Yield (source, block, release, deadline) for each slot, using earliest-deadline-first scheduling."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts = Counter()
    for slot in range(n_slots):
        next_blocks = [
            (
                source,
                block_counts[source],
                block_counts[source] // share,
                math.ceil((block_counts[source] + 1) / share),
            )
            for source, share in shares.items()
        ]
        selected_block = min(
            (block for block in next_blocks if block[2] <= slot),
            key=lambda block: block[3],
        )
        block_counts[selected_block[0]] += 1
        yield selected_block


@pytest.fixture(scope="module")
def rows():
    sources = ["web"] * 200 + ["books"] * 31 + ["forum"] * 7
    return [
        *((doc_id, "text", source) for doc_id, source in enumerate(sources)),
        *((*row, None) for row in make_edge_case_rows()),
    ]


def test_mixture_matches_reference_schedule_and_uses_every_row(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows, ["source"]))
    mixed_rows = sorted(
        mix_sources(docs_df, WEIGHTS | {"absent": 9}, block_docs=3).collect(),
        key=lambda row: row.position,
    )
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    expected = [
        block
        for block in reference_schedule(WEIGHTS, len(mixed_rows) // 3)
        for _ in range(3)
    ]
    actual = [
        (
            row.source if row.source in WEIGHTS else OTHERS,
            row.block,
            row.release,
            row.deadline,
        )
        for row in mixed_rows
    ]
    assert actual == expected
    assert sort_rows(row[:3] for row in mixed_rows if row.epoch == 0) == sort_rows(rows)
    assert any(row.epoch == 0 for row in mixed_rows[-3:])
    assert {row.stream for row in mixed_rows} == {"not ours"}


def test_without_repeats_stops_at_first_exhausted_source_regardless_of_partitioning(
    spark, settings, rows
):
    def collect_mixture(n_partitions):
        docs_df = documents(spark, rows, ["source"]).repartition(n_partitions)
        return sort_rows(
            mix_sources(
                docs_df, {"web": 2, "books": 1}, block_docs=5, repeat=False
            ).collect()
        )

    baseline = collect_mixture(1)
    assert Counter(row[2] for row in baseline) == {"web": 70, "books": 30}
    assert len({row[0] for row in baseline}) == 100
    settings({"spark.sql.shuffle.partitions": "3"})
    assert collect_mixture(5) == baseline


@hypothesis_settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=8))
def test_pfair_lag_stays_below_one_block(shares):
    period = sum(shares)
    for share, slots in zip(shares, schedule_pfair_period(shares)):
        assert len(slots) == share
        assert all(
            abs(
                sum(slot < current_slot for slot in slots) * period
                - current_slot * share
            )
            < period
            for current_slot in range(period)
        )


def test_computes_smoothed_weight_per_source(spark, rows):
    docs_df = documents(spark, rows, ["source"])
    assert dict(compute_smoothed_weights(docs_df, exponent=1).collect()) == {
        "web": 200,
        "books": 31,
        "forum": 7,
        None: 13,
    }
    assert dict(compute_smoothed_weights(docs_df, exponent=0).collect()) == {
        "web": 1,
        "books": 1,
        "forum": 1,
        None: 1,
    }


def test_many_small_sources_keep_target_weights_under_skew(spark):
    source_sizes = Counter(
        {"hot": 4_000} | {f"site{index}": 3 + index % 3 for index in range(2_000)}
    )
    docs_df = documents(
        spark,
        [
            (doc_id, "text", source)
            for doc_id, source in enumerate(source_sizes.elements())
        ],
        ["source"],
    )
    mixed_rows = sorted(
        mix_sources(docs_df, compute_smoothed_weights(docs_df)).collect(),
        key=lambda row: row.position,
    )
    assert sum(row.source == "hot" for row in mixed_rows) / len(
        mixed_rows
    ) == pytest.approx(0.06, abs=0.002)
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert sorted(row.doc_id for row in mixed_rows if row.epoch == 0) == list(
        range(source_sizes.total())
    )
    total_weight = sum(size**0.7 for size in source_sizes.values())
    block_counts = Counter()
    block_docs = min(source_sizes.values())
    for row in mixed_rows[::block_docs]:
        assert math.isclose(
            row.target_weight, source_sizes[row.source] ** 0.7 / total_weight
        )
        assert (
            row.block == block_counts[row.source]
            and row.release <= row.slot < row.deadline
        )
        assert all(
            abs(row.block + step - (row.slot + step) * row.target_weight) < 1
            for step in (0, 1)
        )
        block_counts[row.source] += 1
    assert all(
        abs(block_counts[source] - block_counts.total() * size**0.7 / total_weight) < 1
        for source, size in source_sizes.items()
    )


@pytest.mark.parametrize("stretches", [1, 2, 7, 31, 90, 400])
def test_partitioned_schedule_matches_sequential_reference(spark, settings, stretches):
    rng = random.Random(stretches)
    weights = [rng.randint(1, 4**tier) ** 0.7 for tier in range(7)]
    tier_sizes = rng.choices(range(1, 5), k=7)
    source_weights = {
        (tier, member): Fraction(weights[tier])
        for tier in range(7)
        for member in range(tier_sizes[tier])
    }
    settings({"spark.sql.shuffle.partitions": str(stretches)})
    actual = sorted(WeightTiers(weights, tier_sizes).schedule(spark, 400).collect())
    assert actual == [
        (slot, *source, *block)
        for slot, (source, *block) in enumerate(reference_schedule(source_weights, 400))
    ]


def test_driver_state_stays_within_memory_limit(spark, settings, monkeypatch):
    monkeypatch.setattr(pfair, "MAX_STATE_BYTES", 3 * 8 * 40)
    settings({"spark.sql.shuffle.partitions": "500"})
    captured_tables = []
    create_dataframe = spark.createDataFrame
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda table: captured_tables.append(table) or create_dataframe(table),
    )
    actual = sorted(WeightTiers(range(1, 41), [1] * 40).schedule(spark, 900).collect())
    assert [row.tier for row in actual] == [
        tier for tier, *_ in reference_schedule(dict(enumerate(range(1, 41))), 900)
    ]
    assert [len(table) for table in captured_tables] == [3]


def test_epochs_are_reshuffled_and_blocks_have_no_duplicates(spark, rows):
    docs_df = documents(spark, rows[:238], ["source"])
    mixed_rows = sorted(
        mix_sources(docs_df, {"web": 1, "books": 1, "forum": 1}).collect(),
        key=lambda row: row.position,
    )
    assert all(
        len({row.doc_id for row in block}) == 4 for block in batched(mixed_rows, 4)
    )
    epochs = list(
        batched((row.doc_id for row in mixed_rows if row.source == "books"), 31)
    )[:-1]
    assert len(epochs) == 6 and all(
        sorted(epoch) == list(range(200, 231)) for epoch in epochs
    )
    assert all(
        len(set(pairwise(left)) & set(pairwise(right))) < 8
        for left, right in combinations(epochs, 2)
    )


def test_repeats_of_single_document_source_are_spread_out(spark, rows):
    docs_df = documents(spark, rows[:201], ["source"])
    mixed_rows = mix_sources(docs_df, compute_smoothed_weights(docs_df)).collect()
    positions = sorted(row.position for row in mixed_rows if row.source == "books")
    assert (
        len(positions) >= 4
        and min(later - earlier for earlier, later in pairwise(positions)) > 20
    )


def test_only_identical_rows_share_full_row_hash(spark):
    distinct_rows = [
        ("a", None, None),
        (None, "a", None),
        ("a", None, {"k": 1}),
        ("a", None, {"k": 2}),
    ]
    df = spark.createDataFrame(
        distinct_rows * 2, "one string, other string, extras map<string, int>"
    )
    df = df.selectExpr("*", "NULL AS untyped")
    assert list(Counter(df.select(full_row_hash(df)).collect()).values()) == [2] * len(
        distinct_rows
    )


def assert_in_training_order(spark, rows, n_text_shuffles):
    docs_df = with_conflicting_columns(documents(spark, rows, ["source"])).checkpoint()
    mixture_df = mix_documents(docs_df, WEIGHTS)
    actual = mixture_df.collect()
    expected = mix_sources(docs_df, WEIGHTS).orderBy("position").collect()
    assert [(row.doc_id, *row[2:]) for row in actual] == [
        (row.doc_id, *row[2:]) for row in expected
    ]
    assert sort_rows(row[:3] for row in actual if row.epoch == 0) == sort_rows(rows)
    plan = (
        mixture_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[2]
    )
    assert len(re.findall(r"(?<!Broadcast)Exchange", plan)) == 2 * n_text_shuffles - 1


def test_texts_are_shuffled_once_into_training_order(spark, rows):
    assert_in_training_order(spark, rows, n_text_shuffles=1)


@pytest.mark.usefixtures("as_if_huge")
class TestWithoutBroadcasts:
    def test_joining_large_schedule_adds_one_text_shuffle(self, spark, rows):
        assert_in_training_order(spark, rows[:238], n_text_shuffles=2)

    @pytest.mark.parametrize("repeat", [True, False])
    def test_dataframe_and_dict_weights_produce_same_mixture(self, spark, rows, repeat):
        docs_df = documents(spark, rows, ["source"])
        weights = {"web": 5, "books": 2, "forum": 2, None: 1}
        weights_df = spark.createDataFrame(
            list(weights.items()), "source string, weight int"
        )
        rows_from_dataframe, rows_from_dict = (
            mix_sources(docs_df, source_weights, repeat=repeat).collect()
            for source_weights in (weights_df, weights)
        )
        assert sort_rows(rows_from_dataframe) == sort_rows(rows_from_dict)


@pytest.mark.parametrize(
    "weights", [[("web", -1)], [("web", 1), ("web", 2)], [("web", 1), ("forum", 999)]]
)
def test_rejects_invalid_weights_dataframe(spark, rows, weights):
    with pytest.raises(InvalidInputError):
        mix_sources(
            documents(spark, rows, ["source"]),
            spark.createDataFrame(weights, "source string, weight int"),
        )


def test_rejects_too_many_distinct_weights_for_driver(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_DISTINCT_WEIGHTS", 3)
    docs_df = documents(spark, rows, ["source"])
    with pytest.raises(InvalidInputError, match="different weights"):
        mix_sources(docs_df, compute_smoothed_weights(docs_df))


def test_rejects_excessive_oversampling(spark, rows):
    with pytest.raises(InvalidInputError, match="forum"):
        mix_sources(documents(spark, rows, ["source"]), {"web": 1, "forum": 999})


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs_df = documents(spark, [], ["source"])
    assert mix_sources(docs_df, compute_smoothed_weights(docs_df)).collect() == []
    with pytest.raises(InvalidInputError):
        mix_sources(docs_df, {"web": -1})


def test_query_schedules_every_document_and_matches_target_weights(spark, small_tables):
    mixed_rows = queries.source_mixture(spark, small_tables).collect()
    assert {row.doc_id for row in mixed_rows} == {
        doc_id for doc_id, _ in read_documents(small_tables)
    }
    source_counts = Counter((row.source, row.target_weight) for row in mixed_rows)
    assert all(
        abs(count - weight * len(mixed_rows)) < 4
        for (_, weight), count in source_counts.items()
    )
