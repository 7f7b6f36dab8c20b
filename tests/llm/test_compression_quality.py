"""Test the compression classifier's held-out accuracy and compare its scores with a zstandard reference."""

import base64
import math
import random
import string
import zlib

import pyarrow.parquet as pq
import pytest
import zstandard

from keepline.llm import queries
from keepline.llm.compression_quality import CompressionClassifier
from keepline.queries.tables import read
from tests.llm.corpora import (
    documents,
    sort_rows,
    junk,
    make_labels_df,
    make_edge_case_rows,
    prose,
    read_documents,
    with_conflicting_columns,
)


def scores(classifier, docs_df):
    return sort_rows(docs_df.select("doc_id", classifier.score()).collect())


def generate_noise_texts():
    """Generate null, empty, random and repetitive texts."""
    rng = random.Random(0)
    return [
        None,
        "",
        base64.b64encode(rng.randbytes(1_500)).decode(),
        "".join(rng.choices(string.punctuation, k=2_000)),
        *(
            " ".join(
                "".join(rng.choices(string.ascii_lowercase, k=6))
                for _ in range(n_words)
            )
            for n_words in (20, 300)
        ),
        " ".join(str(rng.randrange(10**5)) for _ in range(300)),
        "the " * 500,
    ]


@pytest.fixture(scope="module")
def fitted(spark, medium_tables):
    return CompressionClassifier.fit(
        read(spark, medium_tables, "documents"), read(spark, medium_tables, "labels")
    )


def test_noise_and_empty_texts_score_low(spark, fitted):
    assert all(
        score <= 0.2 + 1e-12
        for _, score in scores(
            fitted, documents(spark, enumerate(generate_noise_texts()))
        )
    )


def test_scores_match_zstandard_reference_and_penalty_never_increases_score(
    spark, fitted, small_tables
):
    def compressed_size(chunk, dict_data):
        dictionary = zstandard.ZstdCompressionDict(dict_data)
        compressor = zstandard.ZstdCompressor(
            3, dictionary, write_content_size=False, write_dict_id=False
        )
        return len(compressor.compress(chunk))

    def calibrate(margin):
        return 1 / (1 + math.exp(-fitted.intercept - fitted.slope * margin))

    texts, (low, high) = [
        *generate_noise_texts(),
        *(text for _, text in read_documents(small_tables)),
    ], fitted.usual_ratios
    scores_by_id = dict(scores(fitted, documents(spark, enumerate(texts))))
    n_unpenalized = 0
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        chunks = [data[start : start + 512] for start in range(0, len(data), 512)] or [
            b""
        ]
        bad_size, good_size = (
            sum(compressed_size(chunk, dict_data) for chunk in chunks)
            for dict_data in fitted.dictionaries
        )
        margin, ratio = (bad_size - good_size) / max(bad_size, good_size), min(
            bad_size, good_size
        ) / (len(data) + 9 * len(chunks))
        penalty = min(margin, max(0, low - ratio, ratio - high)) if margin > 0 else 0
        assert scores_by_id[doc_id] == pytest.approx(calibrate(margin - penalty))
        assert scores_by_id[doc_id] <= calibrate(margin) + 1e-12
        n_unpenalized += not penalty
    assert fitted.slope > 0 and n_unpenalized > 0.7 * len(texts)


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_tables, tmp_path
):
    labels_df = pq.read_table(f"{medium_tables}/labels.parquet").to_pandas()
    scores_df = (
        queries.quality_scores(spark, medium_tables)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert scores_df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_df.doc_id
    ]
    assert scores_df.predicted.tolist() == (scores_df.score >= 0.3).tolist()
    held_out_df = scores_df[scores_df.held_out].merge(labels_df)
    assert (held_out_df.predicted == held_out_df.quality).mean() >= 0.93
    assert ((held_out_df.score - held_out_df.quality) ** 2).mean() < 0.05

    labels_df.loc[labels_df.doc_id.isin(held_out_df.doc_id), "quality"] ^= 1
    labels_df.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    flipped_label_scores_df = queries.quality_scores(spark, str(tmp_path)).toPandas()
    assert flipped_label_scores_df.sort_values("doc_id", ignore_index=True).equals(
        scores_df
    )


def test_classifier_fit_on_capped_sample_scores_edge_cases_and_full_texts(spark):
    rows = [
        (doc_id, (prose if doc_id % 2 else junk)(doc_id, 200)) for doc_id in range(240)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(240)]
    labels += [(1, 1), (3, 0), (5, None), (None, 0), (9001, 1), (777, 1)]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*rows, *make_edge_case_rows(), (500, f"{prose(1, 300)} {junk(2, 9_000)}")],
        )
    )
    classifier = CompressionClassifier.fit(
        docs_df, make_labels_df(spark, labels), max_docs_per_label=80
    )
    actual = scores(classifier, docs_df)
    assert len(actual) == len(rows) + len(make_edge_case_rows()) + 1
    assert all(0 <= score <= 1 for _, score in actual)
    scores_by_id = dict(actual)
    assert scores_by_id[9001] == scores_by_id[9002] < 0.3
    assert scores_by_id[500] < 0.3 < scores_by_id[9006]
    assert all((scores_by_id[doc_id] > 0.5) == doc_id % 2 for doc_id in range(240))


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    classifier = CompressionClassifier.fit(docs_df, make_labels_df(spark, []))
    assert scores(classifier, docs_df) == sort_rows((doc_id, 0.5) for doc_id, _ in rows)
