"""Test cached token counts against full-text encoding with the tokenizer libraries."""

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim
from tokenizers import Tokenizer

from keepline.errors import MissingInputError
from keepline.llm import queries
from keepline.llm.token_counts import Vocabulary, _CachedTokenCounter, count_tokens
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_documents,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*" \n\t\xa0\x85\u2003\x1f'sé1.日😀", "  ", "the", "<|endoftext|>"]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def byte_level():
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_edge_cases(spark, tmp_path, name):
    rows = [*make_edge_case_rows(), (1, "a  <|endoftext|> it's\n\n  b ")]
    reference_count = make_reference_counter(name)
    docs = with_conflicting_columns(documents(spark, rows))
    counts_df = count_tokens(
        docs, Vocabulary.from_file(get_tokenizer_path(name)), str(tmp_path)
    )
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text or ""), False)
        for doc_id, text in rows
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


@hypothesis_settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_per_word_counting_matches_full_text_encoding(byte_level, texts):
    expected = [
        len(byte_level.encode(text, add_special_tokens=False)) for text in texts
    ]
    assert (
        _CachedTokenCounter(byte_level)(pa.array(["skipped", *texts])[1:]).tolist()
        == expected
    )


def test_appends_only_distinct_cache_misses(spark, tmp_path):
    vocabulary = Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.json"))

    def count_with_cache(texts, vocabulary=vocabulary, normalise=None):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), vocabulary, str(tmp_path), normalise
        )
        cache_size = spark.read.parquet(str(tmp_path)).count()
        return [
            (row.n_tokens, row.cached) for row in sorted(counts_df.collect())
        ], cache_size

    assert count_with_cache(["a b", "a b", None, ""]) == (
        [(2, False), (2, False), (0, False), (0, False)],
        2,
    )
    assert count_with_cache([" a b ", "c"], normalise=trim) == (
        [(2, True), (1, False)],
        3,
    )
    assert count_with_cache(["c"]) == ([(1, True)], 3)
    assert count_with_cache(
        ["c"], Vocabulary(vocabulary.library, vocabulary.content + b" ")
    ) == ([(1, False)], 4)
    assert count_with_cache([]) == ([], 4)


def test_query_flags_long_documents(spark, small_tables):
    reference_count = make_reference_counter("byte_bpe_50k.json")
    expected = [
        (doc_id, reference_count(text), reference_count(text) > 1024)
        for doc_id, text in read_documents(small_tables)
    ]
    counts_df = queries.token_counts(spark, small_tables).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


def test_missing_tokenizer_error_includes_filename(tmp_path):
    with pytest.raises(MissingInputError, match="absent.json"):
        Vocabulary.from_file(str(tmp_path / "absent.json"))
