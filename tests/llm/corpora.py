"""Small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    row_id row_digest document data offset spans fingerprint component_id origin content_digest n_tokens score
    label quality kept stratum level contaminated block bucket stream rank odd.`name
""".split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with skewed frequencies. Deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        VOCABULARY[int(len(VOCABULARY) * rng.random() ** 3)] for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return " ".join(sentences)


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Return the text with ``n_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text that is all caps, pipe-delimited or symbol-heavy."""
    words = prose(seed, n_words).split()
    return ["!! ".join(words).upper(), " | ".join(words), "### ".join(words)][seed % 3]


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    fields = [("doc_id", pa.int64()), ("quality", pa.int32())]
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), pa.struct(fields)))
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, blank, short, non-ASCII and very long texts, with null, duplicate and boundary IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "ÀB ÿ 😀\xa0x\u2003y \x00 日本語\x1f z"),
        (9006, prose(9006, 30_000)),
        (9007, prose(9007, 120)),
        (9007, prose(9007, 120)),
        (9007, prose(9008, 120)),
        (None, prose(9009, 120)),
        (None, prose(9010, 120)),
        (-(2**63), prose(9011, 50)),
        (2**63 - 1, "a" * 20_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Create a multi-partition DataFrame with an ID, text and string ``extra_columns``."""
    fields = [
        ("doc_id", pa.int64()),
        *[(name, pa.string()) for name in ("text", *extra_columns)],
    ]
    table = pa.Table.from_struct_array(pa.array(list(rows), pa.struct(fields)))
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("not ours") for name in CONFLICTING_COLUMNS})


def read_documents(folder: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def _generate_vocabulary(size: int) -> list[str]:
    rng = random.Random(0)
    syllables = [
        letter + vowel
        for letter in string.ascii_lowercase
        if letter not in "aeiouqxz"
        for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(size)]


VOCABULARY = _generate_vocabulary(3_000)
