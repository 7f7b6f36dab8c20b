"""Flat reports with one compact row per document, using digests in place of paths, lists and texts."""

from pyspark.sql import DataFrame

from keepline.llm.merkle import Manifest, hash_children, sibling_digests
from keepline.llm.periodic_runs import find_runs, most_repeated_run


def build_audit_report(docs: DataFrame, received_docs: DataFrame) -> DataFrame:
    """Report each document's entry in the manifest of ``docs`` and whether its received copy hashes to the same root."""
    proof_digest = hash_children(sibling_digests()).alias("proof_sha256")
    audited = Manifest.build(docs).audit(received_docs)
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run (or nulls), and digests of its runs and collapsed text."""
    run_lines_sql = r"transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\n'))"
    return (
        find_runs(docs)
        .withColumn("strongest", most_repeated_run())
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "strongest.*",
            "1000 * strongest.length div strongest.period AS exponent_milli",
            f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
            "sha2(collapsed_text, 256) AS collapsed_sha256",
        )
    )
