"""Helpers for comparing results and inspecting plans."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from staylens.queries.definitions import build_sql
from staylens.sources import schemas
from staylens.sources.files import HadoopFiles

# Force cluster-scale plans on small inputs: shuffle joins and no partition coalescing.
CLUSTER_PLAN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}/."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def collect_tuples(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect the rows of a DataFrame, Arrow table or iterable as tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns], strict=True))
    return [tuple(row) for row in table]


def assert_rows_equal(
    actual, expected, *, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    """Assert that two tables contain the same rows, with floats equal within the tolerance."""
    actual = collect_tuples(actual)
    expected = collect_tuples(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        matches = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row}, expected {expected_row}"


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that a result matches the schema and rows of its SQL definition, run in DuckDB."""
    with duckdb.connect() as conn:
        for table_name in schemas.SCHEMA_BY_TABLE:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(file_pattern)).create_view(table_name)
        expected = conn.sql(build_sql(query_name)).to_arrow_table()
    actual = result_df.toArrow()
    assert _fields(actual) == _fields(
        expected
    ), f"{_fields(actual)}, expected {_fields(expected)}"
    assert_rows_equal(actual, expected.select(actual.column_names))


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Override the Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(path_fragment: str) -> Iterator[None]:
    """Inject a worst-case job failure: after a table's files are written but before they are published."""
    original_publish = HadoopFiles.publish_text

    def publish_or_fail(files: HadoopFiles, path: str, text: str) -> None:
        if path_fragment in "/".join(Path(path).parts[-3:]):
            raise SimulatedJobFailure(path)
        original_publish(files, path, text)

    with mock.patch.object(HadoopFiles, "publish_text", publish_or_fail):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written while ``action`` runs."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed, written or collected in a ``with`` block."""
    plans = []

    def patch_action(
        target_class: type, action: str, get_df: Callable
    ) -> AbstractContextManager:
        original = getattr(target_class, action)

        def record_and_run(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        return mock.patch.object(target_class, action, record_and_run)

    with ExitStack() as patches:
        patches.enter_context(
            patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
        )
        for action in ("checkpoint", "collect", "toArrow"):
            patches.enter_context(patch_action(ClassicDataFrame, action, lambda df: df))
        yield plans


def _fields(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def _is_close(a, b, tolerance: float) -> bool:
    if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
        return a == b
    return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
        math.isnan(a) and math.isnan(b)
    )


def _sort_key(row: tuple) -> list:
    def key(value):
        if value is None or value != value:
            return (0, value is None)
        return (1, round(value, 5) if isinstance(value, float) else value)

    return [key(value) for value in row]
