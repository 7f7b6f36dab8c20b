"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Data stored here survives executor loss. Jobs clean up their scratch data when they finish.
An operator's result is read lazily from here after the call returns, so code that calls operators
directly should both call them and write the result inside a ``scratch_scope``.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from keepline.errors import MissingInputError
from keepline.session import unless_configured
from keepline.sources.storage import Location

Job = TypeVar("Job", bound=Callable)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Results whose estimated input exceeds this size are materialized as Parquet rather than checkpointed.
MAX_CHECKPOINT_BYTES = 16 * 2**20

_scratch_folder_lock = threading.Lock()
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Without the setting, a local session gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    with _scratch_folder_lock:
        if sc.getCheckpointDir() is None:
            folder = configured_folder or _create_temp_folder(sc.master)
            sc.setCheckpointDir(folder)
    return configured_folder or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    folder = f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _scoped_paths.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created inside the block.

    Without this, a stream that materializes a result in every micro-batch would fill the shared folder.
    """
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in created_paths:
            Location(spark, folder).remove()


def frees_scratch(job: Job) -> Job:
    """Decorate a job to run in a ``scratch_scope``.

    Its first argument must be a session or DataFrame, and it must not return a DataFrame backed by scratch storage.
    """

    @wraps(job)
    def wrapper(spark_or_df: SparkSession | DataFrame, *args, **kwargs):
        with scratch_scope(
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        ):
            return job(spark_or_df, *args, **kwargs)

    return wrapper


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete the shuffle files of each action in the block as soon as that action ends.

    They would otherwise stay on the executors' disks until a later garbage collection, even though
    a materialized result never needs them again.
    """
    return unless_configured(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of ``df``'s source tables from plan statistics, without running a job.

    The estimate is good enough to choose the cheaper of two correct plans, but does not bound the result size.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it for reuse.

    A checkpoint has the lowest setup cost. Parquet is more compact and supports column pruning,
    which matters more for large data.
    """
    if estimate_input_bytes(df) <= MAX_CHECKPOINT_BYTES:
        return checkpoint(df)
    folder = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_and_count(df: DataFrame, sum_expr: str = "1") -> tuple[DataFrame, int]:
    """Materialize ``df`` and, in the same pass, count its rows or sum the SQL expression ``sum_expr``."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(f"sum({sum_expr}) AS total"))
    )
    return materialized_df, observation.get["total"] or 0


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise MissingInputError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="keepline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
