"""Test SimHash fingerprints, edges and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from keepline.llm import queries
from keepline.llm.arrays import rebatch_by_key
from keepline.llm.components import connected_components
from keepline.llm.simhash import (
    _build_chains,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_documents,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_groups(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = brute_force_groups([fingerprint for _, fingerprint in hashed_rows], 3)
    for doc_id, fingerprint in hashed_rows:
        members = [
            other_id
            for other_id, other_fingerprint in hashed_rows
            if other_fingerprint in groups[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (member for member in members if member is not None), default=None
        ), len(members)


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (i, replace_random_words(prose(1, 400), i, i % 7)) for i in range(10, 50)
    ]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        (1, "ONE"),
        (2, "Two words"),
        (3, "two\nWORDS"),
        (None, prose(1, 400)),
    ]


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark, rows):
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sort_rows(
        (row[0], row[1] % 2**64, *row[2:]) for row in actual
    ) == sort_rows(expected_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    groups = brute_force_groups([reference_simhash(text) for _, text in rows], 3)
    expected = {
        (component_id, min(groups[fingerprint]))
        for _, fingerprint, component_id, _ in expected_groups(rows)
    }
    assert sort_rows(
        (row.doc_id, min(groups[reference_simhash(row.text)]))
        for row in deduplicated_df.collect()
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_formats_fingerprints_as_hex(spark, small_tables):
    groups = expected_groups(read_documents(small_tables))
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest) for doc_id, fingerprint, *rest in groups
    ]
    assert sort_rows(
        queries.simhash_groups(spark, small_tables).collect()
    ) == sort_rows(expected)


def test_fingerprints_differing_in_three_nibbles_share_a_bucket_and_sub_bucket():
    chains = [(chain.key_mask, chain.finer_masks()) for chain in _build_chains(3)]
    assert all(mask.bit_count() == 52 for _, sub_masks in chains for mask in sub_masks)
    for nibbles in combinations(range(16), 3):
        diff_mask = sum(15 << 4 * nibble for nibble in nibbles)
        assert any(
            not diff_mask & key_mask and not diff_mask & mask
            for key_mask, sub_masks in chains
            for mask in sub_masks
        )


@pytest.mark.parametrize("distance, crowded", [(3, 4_096), (3, 2), (5, 20)])
def test_edges_produce_same_components_as_brute_force(spark, distance, crowded):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(15):
            fingerprints.add(fingerprint - 2**63)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    edges = find_near_duplicate_edges(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        distance,
        crowded,
    )
    roots = {
        fingerprint: min(group)
        for fingerprint, group in brute_force_groups(fingerprints, distance).items()
    }
    assert dict(connected_components(edges).collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_connected_components_of_long_path_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(0).sample(range(60), 60)
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(path, path[1:])], "node long, root long"
    )
    assert sorted(connected_components(edges).collect()) == [
        (node, 0) for node in range(1, 60)
    ]


def test_rebatch_splits_on_key_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1], [], [1, 2], [3, 3], [4])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")] == [
        [1, 1, 1, 1],
        [2],
        [3, 3],
        [4],
    ]
    assert [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key", 5)
    ] == [[1, 1, 1, 1, 2], [3, 3, 4]]
