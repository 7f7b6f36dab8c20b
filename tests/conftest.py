import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from keepline.operators import (
    churn_rates,
    cleaning,
    duplicates,
    encoding,
    frequencies,
    lookup,
    ordering,
)
from keepline.session import start_session
from keepline.sources import scratch
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Most test plans run once on a few rows and finish before full JIT optimisation would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Jakarta",
    }
    session = start_session("keepline tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session config for the duration of the test."""
    overridden_keys = []

    def set_conf(overrides: Mapping[str, str]) -> None:
        overridden_keys.extend(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the path to the sample dataset of about 1,200 customers."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path to the sample dataset of about 12,000 customers."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.awkward_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with a model and saved settings but no customers, lines, forms or scores."""
    empty_overrides = dict.fromkeys(
        ["subscribers", "export_lines", "form_requests", "legacy_scores"], []
    )
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), made_up.awkward_tables() | empty_overrides
    )


@pytest.fixture(scope="class")
def as_if_large() -> Iterator[None]:
    """Force small tables through the code paths used for millions of rows."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(duplicates, "SEARCHED_BYTES", range(2**30))
        patch.setattr(scratch, "MAX_CHECKPOINT_BYTES", -1)
        yield


@pytest.fixture(scope="class")
def as_if_huge(spark: SparkSession, as_if_large: None) -> Iterator[None]:
    """Lower every size threshold to force small tables through the code paths used for very large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_SLICE_ROWS", 2)
        patch.setattr(frequencies, "MAX_BUFFERED_VALUES", 0)
        patch.setattr(churn_rates, "MAX_WINDOW_ROWS", 0)
        patch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(cleaning, "MAX_INLINE_ENTRIES", 2)
        patch.setattr(encoding, "MAX_INLINE_ENTRIES", 6)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        yield
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
