"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a session, the output of the previous stage, and the directory containing the ``labels``
and ``benchmark`` tables. All but the last preserve the input columns. The first stage drops null and empty
texts, and the second removes duplicate rows. Documents are not dropped for having a null id, language or
source, and every stage accepts an empty table. The last stage adds the schedule columns, overwriting any
existing columns with the same names. The session configuration is left unchanged.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from keepline.llm.decontamination import drop_contaminated
from keepline.llm.markov import RandomnessModel, generate_labelled_samples
from keepline.llm.mixing import mix_documents, compute_smoothed_weights
from keepline.llm.quality_rules import QualityFilter
from keepline.llm.secret_scans import redact_secrets
from keepline.llm.simhash import drop_near_duplicates
from keepline.queries.tables import read
from keepline.session import start_session, unless_configured
from keepline.sources.scratch import new_scratch_path, shuffle_cleanup, scratch_scope
from keepline.sources.storage import publish_table, write_table

# Python workers retain the memory of their largest batch through all later stages, so keep batches small.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or a rule certified on the labelled data for their language."""
    with unless_configured(spark, SMALL_ARROW_BATCH_CONF):
        return QualityFilter.calibrate(docs, read(spark, sf_dir, "labels")).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates."""
    with unless_configured(spark, SMALL_ARROW_BATCH_CONF):
        return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    with unless_configured(spark, SMALL_ARROW_BATCH_CONF):
        return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if present. No documents are dropped."""
    redacted = redact_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    )
    return redacted.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order all documents for training and add schedule columns. Small sources are upsampled to their weights."""
    return mix_documents(docs, compute_smoothed_weights(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to shared scratch storage and reading it back."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark), shuffle_cleanup(spark), unless_configured(
            spark, SMALL_ARROW_BATCH_CONF
        ):
            docs = write_table(stage(spark, docs, sf_dir), stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="where to publish the mixture")
    args = parser.parse_args()
    spark = start_session("keepline corpus")
    with scratch_scope(spark):
        publish_table(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
