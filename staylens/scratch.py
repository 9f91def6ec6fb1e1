"""Store intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Without that setting a local session gets a temporary folder. A cluster session is refused,
    because its executors would not see one another's files.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="staylens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result, cleaned up by the enclosing :func:`temporary_steps`, if any."""
    path = new_scratch_path(spark, "step")
    _temporary_folders.get([]).append(path)
    return path


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results this thread wrote in the block on exit, even after an error.

    DataFrames created in the block may depend on those files, so write them out before exiting.
    Only paths returned by :func:`new_intermediate_path` inside the block are deleted.
    """
    paths: list[str] = []
    token = _temporary_folders.set(paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`checkpoint`, but also compute the named aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return checkpointed_df, observation.get


def stored_copy(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` as Parquet on shared storage and return the new DataFrame and its row count.

    Use this in loops instead of :func:`checkpoint`, which preserves the optimiser's size estimate. Each
    join multiplies that estimate, until arithmetic on million-digit numbers dominates planning time.
    """
    materialized_df, metrics = materialize_with_metrics(rows, row_count=count("*"))
    return materialized_df, metrics["row_count"]


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`stored_copy`, but compute the named aggregates during the write."""
    path = new_intermediate_path(rows.sparkSession)
    metrics = write_with_metrics(rows, path, **aggregates)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


def write_with_metrics(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    /,
    **aggregates: Column,
) -> dict:
    """Write a table as Parquet to a new directory and return the named aggregates observed during the write."""
    observation = Observation()
    observed_df = table.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get
