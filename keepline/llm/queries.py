"""Queries that run each corpus operator on a full table with its production settings.

Each query takes a session and a folder containing ``documents``, ``labels``, ``benchmark`` and ``pages``,
each stored as ``<name>.parquet``. Where an operator returns text, its query returns a digest instead.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lower, lpad

from keepline.errors import MissingInputError
from keepline.llm.chunk_recipes import ChunkedCorpus
from keepline.llm.compression_quality import CompressionClassifier
from keepline.llm.decontamination import find_contamination
from keepline.llm.html_examples import generate_example_blocks
from keepline.llm.html_extraction import BlockClassifier
from keepline.llm.lempel_ziv import remove_repeated_words
from keepline.llm.markov import RandomnessModel, generate_labelled_samples
from keepline.llm.mixing import mix_sources, compute_smoothed_weights
from keepline.llm.quality_rules import QualityFilter
from keepline.llm.reports import build_audit_report, build_periodic_run_report
from keepline.llm.secret_scans import BASE_PATTERNS, RANDOM_KIND, scan_secrets
from keepline.llm.simhash import find_near_duplicate_groups
from keepline.llm.suffix_array import remove_repeated_bytes
from keepline.llm.token_counts import Vocabulary, count_tokens
from keepline.queries.tables import read
from keepline.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1_024
HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
MIN_QUALITY_SCORE = 0.3


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_counts(
    spark: SparkSession,
    folder: str,
    cache: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length.

    If no ``cache`` folder is given, the run starts with an empty cache.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    vocabulary = Vocabulary.from_file(os.path.join(tokenizer_dir, TOKENIZER_FILE))
    counts = count_tokens(
        read(spark, folder, "documents"),
        vocabulary,
        cache or new_scratch_path(spark, "token-cache"),
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "cached",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 35-word passage that occurs more than once, and summarise what remains of each document."""
    deduplicated = remove_repeated_words(read(spark, folder, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once, and summarise what remains of each document."""
    deduplicated = remove_repeated_bytes(read(spark, folder, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a compression classifier, holding out a fifth of them from training."""
    docs = read(spark, folder, "documents")
    classifier = CompressionClassifier.fit(
        docs, read(spark, folder, "labels").filter(f"NOT ({HELD_OUT})")
    )
    scored = docs.select(
        "doc_id", expr(HELD_OUT).alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against the base rules and the rules calibrated on the labels for its language."""
    docs = read(spark, folder, "documents")
    return QualityFilter.calibrate(docs, read(spark, folder, "labels")).judge(docs)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = BlockClassifier.fit(generate_example_blocks(spark)).extract(
        read(spark, folder, "pages")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches."""
    docs = read(spark, folder, "documents")

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_spans_sql = f"filter(spans, span -> span.kind != '{RANDOM_KIND}')"
    return scan_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(spans, span -> span.kind = '{pattern.kind}'))) AS n_{pattern.kind}"
            for pattern in BASE_PATTERNS
        ],
        f"sha2({format_spans(pattern_spans_sql)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark question, either verbatim or with different values."""
    return find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule all documents, downweighting large sources and upweighting small ones."""
    docs = read(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_smoothed_weights(docs))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document in the group is kept."""
    return ChunkedCorpus.of(read(spark, folder, "documents")).duplicate_groups()


def manifest_audit(
    spark: SparkSession, folder: str, received: str | None = None
) -> DataFrame:
    """Verify each document's inclusion in the corpus using a Merkle manifest.

    ``received`` is the folder of a copy to audit. If omitted, the corpus is audited against itself.
    """
    return build_audit_report(
        read(spark, folder, "documents"), read(spark, received or folder, "documents")
    )


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periodic runs of words in each document and report the one with the most repetitions."""
    return build_periodic_run_report(read(spark, folder, "documents"))
