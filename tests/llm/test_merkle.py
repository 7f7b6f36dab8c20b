"""Tests for the Merkle manifest against a reference tree built level by level in pure Python."""

import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import col, isnull, reverse

from keepline.errors import InvalidInputError
from keepline.llm.merkle import TreeLayout, Manifest, compute_root
from keepline.llm.reports import build_audit_report
from tests.llm.corpora import sort_rows, make_edge_case_rows, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha256_hex(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def reference_tree(nodes, arity):
    """Return the root hash and each input node's proof path, as (left, right) siblings per level."""
    paths = [[] for _ in nodes]
    positions = range(len(nodes))
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for path, position in zip(paths, positions):
            group_index, offset = divmod(position, arity)
            path.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, positions = [sha256_hex(group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], paths


def reference_report(rows, tamper_fn, arity=3):
    """Yield each row's id, leaf hash, subroot, root, proof digest, recomputed root and verification result."""

    def manifest_sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            plain_leaf(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(
            sorted(rows, key=manifest_sort_key), key=lambda row: row[1]
        )
    ]
    subtrees = [
        reference_tree([plain_leaf(row) for row in source_rows], arity)
        for source_rows in source_groups
    ]
    root, subroot_paths = reference_tree([subroot for subroot, _ in subtrees], arity)
    for source_rows, (subroot, leaf_paths), subroot_path in zip(
        source_groups, subtrees, subroot_paths
    ):
        for row, leaf_path in zip(source_rows, leaf_paths):
            node_hash = plain_leaf(tamper_fn(row))
            for left, right in leaf_path + subroot_path:
                node_hash = sha256_hex([*left, node_hash, *right])
            proof_digest = sha256_hex(
                sibling
                for left, right in leaf_path + subroot_path
                for sibling in left + right
            )
            yield row[0], plain_leaf(
                row
            ), subroot, root, proof_digest, node_hash, node_hash == root


def tamper(row):
    return (*row[:4], f"{row[4]}!") if row[0] and row[0] % 4 == 1 else row


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def rows():
    source_sizes = {"hot": 244, "": 1, "é": 2, "Z": 3, "😀": 4, "～": 9, "ten": 10} | {
        f"s{n}": 1 for n in range(20)
    }
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    regular_rows = [
        (7 * index % 1_000, source, "en", index, f"text {index}")
        for index, source in enumerate(sources)
    ]
    return regular_rows + [
        (doc_id, None, None, None, text) for doc_id, text in make_edge_case_rows()
    ]


@pytest.fixture(scope="module")
def binary_manifest(spark, rows):
    return Manifest.build(table(spark, rows), TreeLayout(arity=2, block_levels=3))


def test_report_matches_reference_on_edge_case_rows(spark, rows):
    docs_df, received_df = (
        with_conflicting_columns(table(spark, input_rows))
        for input_rows in (rows, list(map(tamper, rows)))
    )
    assert sort_rows(build_audit_report(docs_df, received_df).collect()) == sort_rows(
        reference_report(rows, tamper)
    )


def test_tree_built_from_small_blocks_matches_reference(spark, rows, binary_manifest):
    audit_df = binary_manifest.audit(table(spark, list(map(tamper, rows))))
    actual = audit_df.select(
        "doc_id", "leaf", "subroot", "root", "folded_root"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (*row[:4], row[5]) for row in reference_report(rows, tamper, arity=2)
    )


def test_version_copies_only_ancestors_and_shares_other_nodes(
    spark, rows, binary_manifest
):
    audit_rows = binary_manifest.audit(table(spark, list(map(tamper, rows)))).collect()
    shared_nodes = {
        sha256_hex(step.children): step.children
        for row in binary_manifest.proofs().collect()
        for step in row.path
    }

    def get_leaves(digest, nodes):
        return [
            leaf for child in nodes.get(digest, ()) for leaf in get_leaves(child, nodes)
        ] or [digest]

    original_leaves = get_leaves(binary_manifest.root(), shared_nodes)
    assert sorted(original_leaves) == sorted(map(plain_leaf, rows))
    leaf_replacements = {plain_leaf(row): plain_leaf(tamper(row)) for row in rows}
    for row in audit_rows:
        assert len(row.version) == (
            len(row.path) + 1 if row.status == "tampered" else 0
        )
        expected = [
            leaf_replacements[leaf] if leaf == row.leaf else leaf
            for leaf in original_leaves
        ]
        assert get_leaves(row.folded_root, shared_nodes | dict(row.version)) == expected


def test_inclusion_proof_verifies_only_its_own_leaf(binary_manifest):
    root_checks = [
        compute_root(leaf, col("path")) == binary_manifest.root()
        for leaf in (col("leaf"), reverse("leaf"))
    ]
    assert binary_manifest.proofs().select(root_checks).distinct().collect() == [
        (True, False)
    ]


def test_saved_manifest_detects_missing_moved_and_added_rows(
    spark, rows, binary_manifest, tmp_path
):
    binary_manifest.save(str(tmp_path))
    loaded_manifest = Manifest.load(spark, str(tmp_path))
    moved_row = (rows[1][0], "elsewhere", *rows[1][2:])
    added_row = (5_000, "hot", "en", 3, "new")
    received_df = table(spark, [moved_row, added_row, *rows[2:]])
    failed_df = (
        loaded_manifest.audit(received_df)
        .filter("NOT verified")
        .select("doc_id", "status", isnull("folded_root"))
    )
    assert sorted(failed_df.collect()) == [
        (rows[0][0], "missing", True),
        (moved_row[0], "tampered", False),
    ]
    assert sorted(loaded_manifest.unlisted(received_df).collect()) == [
        (row[0], plain_leaf(row)) for row in (moved_row, added_row)
    ]


def test_root_of_single_leaf_tree_equals_leaf(spark):
    input_rows = [(1, "web", None, 0, "")]
    actual = build_audit_report(
        table(spark, input_rows), table(spark, [tamper(*input_rows)])
    ).collect()
    assert sort_rows(actual) == list(reference_report(input_rows, tamper))
    assert actual[0].root == actual[0].leaf


def test_handles_empty_input_and_rejects_invalid_layout(spark):
    manifest = Manifest.build(table(spark, []))
    assert manifest.root() is None and manifest.audit(table(spark, [])).collect() == []
    with pytest.raises(InvalidInputError):
        TreeLayout(arity=1)
