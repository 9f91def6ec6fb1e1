"""Tests that ``temporary_steps`` cleans up only its own intermediate results on exit."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staylens.scratch import get_shared_folder, stored_copy, temporary_steps
from staylens.sources.files import HadoopFiles
from staylens.sources.store import TableStore
from tests.support import SimulatedJobFailure


def list_scratch_paths(spark) -> set[str]:
    pattern = f"{get_shared_folder(spark)}/step-*"
    return set(HadoopFiles(spark, pattern).matching(pattern))


def test_context_removes_own_intermediate_results_even_on_failure(spark):
    existing_df, _ = stored_copy(spark.range(3))
    initial_paths = list_scratch_paths(spark)
    with pytest.raises(SimulatedJobFailure), temporary_steps(spark):
        outer_df, _ = stored_copy(existing_df)
        with temporary_steps(spark):
            stored_copy(outer_df)
            assert len(list_scratch_paths(spark) - initial_paths) == 2
        assert (
            len(list_scratch_paths(spark) - initial_paths) == 1
            and outer_df.count() == 3
        )
        raise SimulatedJobFailure
    assert list_scratch_paths(spark) == initial_paths and existing_df.count() == 3


def test_cleanup_preserves_stored_tables_and_results_from_other_threads(spark):
    with temporary_steps(spark), ThreadPoolExecutor(1) as pool:
        store = TableStore.in_scratch(spark)
        store.write_table("numbers", stored_copy(spark.range(3))[0])
        other_thread_df, _ = pool.submit(stored_copy, spark.range(5)).result()
    assert (store.read_table("numbers").count(), other_thread_df.count()) == (3, 5)
