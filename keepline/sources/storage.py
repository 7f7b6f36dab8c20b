"""Atomic publishing of job output.

Each run writes a new versioned folder under the output path and adds a commit marker after the last
file is written. Readers use the highest committed version. A run therefore replaces the previous one
atomically, and a failed run leaves the previous output intact. Old versions are never
deleted here; retention is up to the data owner.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from keepline.errors import MissingInputError
from keepline.functions.values import quoted
from keepline.session import run_concurrently

PUBLISHED_MARKER = "_PUBLISHED"


class Version(NamedTuple):
    """A committed version of an output."""

    number: int
    folder: str


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def matches(self) -> list[str]:
        """Return the existing paths that match this path or glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def read_note(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        self._files.delete(self._path, True)


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """Return the published versions of an output, oldest first."""
    markers = Location(spark, f"{path}/run-*/{PUBLISHED_MARKER}").matches()
    folders = [marker.removesuffix(f"/{PUBLISHED_MARKER}") for marker in markers]
    return sorted(Version(int(folder.split("-")[-2]), folder) for folder in folders)


@contextmanager
def publishing(spark: SparkSession, path: str, source: str = "") -> Iterator[str]:
    """Yield a new version folder under ``path`` and publish it if the block exits without an error.

    ``source`` identifies the input the output was built from, and is checked by ``is_built_from``.
    """
    next_version = 1 + max(
        (version.number for version in list_versions(spark, path)), default=0
    )
    attempt_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}_{uuid.uuid4().hex[:6]}"
    folder = f"{path}/run-{next_version:06d}-{attempt_id}"
    yield folder
    Location(spark, f"{folder}/{PUBLISHED_MARKER}").write_note(source)


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is a committed output version rather than unversioned files."""
    return bool(Location(spark, f"{folder}/{PUBLISHED_MARKER}").matches())


def is_built_from(spark: SparkSession, path: str, source: str) -> bool:
    """Return whether the output is published and its latest version was built from ``source``."""
    versions = list_versions(spark, path)
    return (
        bool(versions)
        and Location(spark, f"{versions[-1].folder}/{PUBLISHED_MARKER}").read_note()
        == source
    )


def resolve_input_path(
    spark: SparkSession, path: str, what: str, made_by: str | None = None
) -> str:
    """Return the folder of the latest published version, or ``path`` itself for unversioned files.

    If the input is missing, the error describes it as ``what`` and names the upstream stage ``made_by``, if given.
    """
    if Location(spark, f"{path}/run-*").matches():
        if versions := list_versions(spark, path):
            return versions[-1].folder
    elif Location(spark, path).matches():
        return path
    hint = f" Run the {made_by} stage first." if made_by else ""
    raise MissingInputError(f"Cannot find {what} at {path}.{hint}")


def read_table(
    spark: SparkSession, path: str, what: str = "a table", made_by: str | None = None
) -> DataFrame:
    """Read the latest version of a published table, or unversioned Parquet files."""
    return spark.read.parquet(resolve_input_path(spark, path, what, made_by))


def read_tables(
    spark: SparkSession, folder: str, descriptions: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read a group of related tables. ``descriptions`` maps each table name to its description.

    If any are missing, the error lists all the missing tables.
    """
    missing = [
        f"{what} ({name})"
        for name, what in descriptions.items()
        if not Location(spark, f"{folder}/{name}").matches()
    ]
    if missing:
        raise MissingInputError(f"Cannot find {', '.join(missing)} in {folder}.")
    return dict(
        zip(
            descriptions,
            run_concurrently(
                spark,
                [
                    partial(spark.read.parquet, f"{folder}/{name}")
                    for name in descriptions
                ],
            ),
        )
    )


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an append-only Parquet table, returning an empty DataFrame if it does not exist yet."""
    if not Location(spark, path).matches():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet to a new folder and return a DataFrame backed by the written files."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder)
        .select(*map(quoted, rows.columns))
    )


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently, one subfolder per name, and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def write_reports(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    folder: str,
) -> dict[str, DataFrame]:
    """Like ``write_tables``, for tables whose builders trigger Spark jobs. The builders also run concurrently."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(report_builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            report_builders,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in report_builders]
            ),
        )
    )


def publish_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), source: str = ""
) -> DataFrame:
    """Publish ``rows`` as the latest version at ``path`` and return a DataFrame backed by the written files."""
    with publishing(rows.sparkSession, path, source) as folder:
        return write_table(rows, folder, partition_by)
