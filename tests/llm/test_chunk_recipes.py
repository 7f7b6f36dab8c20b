"""Test exact deduplication against a group-by on the full text, and check that chunk recipes round-trip."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from keepline.errors import InvalidInputError
from keepline.llm import chunk_recipes, queries
from keepline.llm.chunk_recipes import (
    ChunkedCorpus,
    ChunkingConfig,
    drop_exact_duplicates,
)
from keepline.llm.queries_sql import EXACT_DUPLICATES
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

LONG = prose(9006, 30_000)
FILLER = "a" * ChunkingConfig().max_bytes
ROWS = [
    *make_edge_case_rows(),
    *((doc_id, prose(1, 300)) for doc_id in range(40)),
    (41, prose(1, 300) + " "),
    (42, prose(1, 300).lower()),
    (43, LONG),
    (44, replace_random_words(LONG, 0)),
    (45, prose(9009, 120)),
    (46, FILLER),
    (47, FILLER * 2),
    (48, FILLER + FILLER.upper()),
    (49, FILLER.upper() + FILLER),
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_duplicate_groups_match_reference_and_recipes_round_trip(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            chunk_recipes, "_chunk_hash", lambda chunk: xxhash64(chunk) % 2
        )
    corpus = ChunkedCorpus.of(with_conflicting_columns(documents(spark, ROWS)))
    assert sort_rows(corpus.duplicate_groups().collect()) == sort_rows(
        reference_exact_dedup(ROWS)
    )

    chunk_rows = corpus.chunks.collect()
    chunks = dict(chunk_rows)
    assert len(chunk_rows) == len(chunks) == len(set(map(bytes, chunks.values())))
    restored = [
        (row.doc_id, b"".join(map(chunks.get, row.recipe)).decode())
        for row in corpus.recipes.collect()
    ]
    assert sort_rows(restored) == sort_rows(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_chunk_boundaries_are_content_defined(spark):
    config = ChunkingConfig()
    chunked_df = config.chunks(
        documents(spark, [(1, LONG), (2, f"A new opening. {LONG}")]).coalesce(1)
    )
    original, shifted = (
        [bytes(chunk) for chunk in row.chunks]
        for row in chunked_df.orderBy("doc_id").collect()
    )
    assert len(original) > 100 and len(set(shifted) - set(original)) <= 2
    assert all(
        config.min_bytes <= len(chunk) <= config.max_bytes for chunk in original[:-1]
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = (
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in deduped_df.collect()
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], row[4]) for row in reference_exact_dedup(ROWS) if row[3]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_texts(spark, rows):
    actual = ChunkedCorpus.of(documents(spark, rows)).duplicate_groups().collect()
    assert sort_rows(actual) == sort_rows(reference_exact_dedup(rows))


def test_rejects_min_chunk_size_below_rolling_hash_window():
    with pytest.raises(InvalidInputError):
        ChunkingConfig(min_bytes=8)


def test_query_matches_sql(spark, medium_tables):
    assert_same_rows(
        queries.exact_duplicates(spark, medium_tables),
        run_sql(EXACT_DUPLICATES, medium_tables),
    )
