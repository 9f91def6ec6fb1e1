from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import assert_true, col, lit

from staylens import scratch
from staylens.sources import keyed_table
from staylens.sources.store import TableStore
from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    get_physical_plan,
    settings,
    measure_shuffle_bytes,
    stop_before_publishing,
    collect_tuples,
)


def test_write_overwrites_entire_table(spark, store):
    store.write_table("numbers", spark.range(5))
    assert (
        store.write_table("numbers", spark.range(2).selectExpr("string(id) AS text"))
        == 2
    )
    assert_rows_equal(store.read_table("numbers"), [("0",), ("1",)])
    assert [Path(path).name for path in store.superseded("numbers")] == [
        "00000001-full"
    ]


def test_empty_write_preserves_existing_table_by_default(spark, store):
    store.write_table("numbers", spark.range(5))
    assert store.write_table("numbers", spark.range(5).where("id < 0")) == 0
    assert store.write_table("numbers", spark.range(5).limit(0)) == 0
    assert store.read_table("numbers").count() == 5
    store.write_table("numbers", spark.range(0), allow_empty=True)
    assert store.read_table("numbers").isEmpty()


def test_missing_table_reads_as_empty(store):
    assert store.read_table("absent").isEmpty()
    assert store.read_table("absent", "id bigint").dtypes == [("id", "bigint")]


def test_append_is_atomic_and_idempotent(spark, store):
    store.write_table("numbers", spark.range(2))
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    with pytest.raises(Exception, match="not true"):
        store.append("numbers", failing_df, "monday")
    assert store.read_table("numbers").count() == 2
    assert store.append("numbers", spark.range(3), "monday") == 3
    assert store.append("numbers", spark.range(3), "monday") == 0
    assert store.read_table("numbers").count() == 5


def test_rejects_path_traversal_in_table_name(spark, store):
    with pytest.raises(ValueError, match="must consist of"):
        store.write_table("../elsewhere", spark.range(1))


def test_merges_do_not_rewrite_base_table_until_changes_exceed_its_size(
    spark, store, monkeypatch
):
    def make_df(num_rows: int, version: int):
        return spark.range(num_rows).withColumn("version", lit(version))

    def get_part_row_counts() -> list[list[int]]:
        return [
            [part.row_count for part in store.parts(name)]
            for name in ("numbers", "numbers.changes")
        ]

    monkeypatch.setattr(keyed_table, "MAX_CHANGE_PARTS", 2)
    target_table = keyed_table.KeyedTable(store, "numbers", ["id"], ["version"])
    target_table.start(make_df(100, 1))
    target_table.merge(make_df(2, 3), "new")
    target_table.merge(make_df(4, 2), "late")
    assert get_part_row_counts() == [[100], [2, 4]]
    assert sorted(collect_tuples(target_table.read()))[:5] == [
        (0, 3),
        (1, 3),
        (2, 2),
        (3, 2),
        (4, 1),
    ]

    target_table.merge(make_df(101, 0), "large")
    assert get_part_row_counts() == [[100], [4, 101]]
    with stop_before_publishing("numbers.changes"), pytest.raises(SimulatedJobFailure):
        target_table.merge(make_df(1, 4), "last")
    target_table.merge(make_df(1, 4), "last")
    assert get_part_row_counts() == [[101], [0, 1]]
    assert_rows_equal(
        target_table.read().groupBy("version").count(),
        [(0, 1), (1, 96), (2, 2), (3, 1), (4, 1)],
    )


def create_versioned_df(spark, keys: range, version: int | None):
    return spark.range(keys.start, keys.stop).withColumn(
        "version", lit(version).cast("int")
    )


def test_single_key_touches_one_partition_and_read_scans_each_table_once(spark, store):
    target_table = keyed_table.KeyedTable(store, "numbers", ["id"], ["version"])
    target_table.start(create_versioned_df(spark, range(200), 1))
    target_table.merge(create_versioned_df(spark, range(1), 2), "first")
    [original_part] = store.parts("numbers")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        matched_df = keyed_table.KeyedTable(
            store, "numbers", ["id"], ["version"]
        ).lookup(spark.range(1))
    assert_rows_equal(matched_df, [(0, 2)])
    assert (
        len(original_part.folders) == 8
        and len({Path(file).parent.name for file in matched_df.inputFiles()}) == 1
    )
    assert get_physical_plan(target_table.read()).count("FileScan") == 2

    target_table.compact()
    [compacted_part] = store.parts("numbers")
    assert (
        len(set(compacted_part.folders) - set(original_part.folders)) == 1
        and store.superseded("numbers") == []
    )
    assert compacted_part.row_count == 200
    assert_rows_equal(
        target_table.read().groupBy("version").count(), [(1, 199), (2, 1)]
    )


def test_empty_initial_load_can_be_backfilled_once(spark, store):
    target_table = keyed_table.KeyedTable(store, "numbers", ["id"], ["version"])
    target_table.start(create_versioned_df(spark, range(0), None))
    target_table.merge(create_versioned_df(spark, range(1, 3), 1), "first")
    target_table.compact()
    target_table.start(create_versioned_df(spark, range(2), None))
    target_table.start(create_versioned_df(spark, range(9), None))
    assert_rows_equal(target_table.read(), [(0, None), (1, 1), (2, 1)])


def test_append_uses_constant_number_of_file_operations(spark, store):
    def record_file_operations(batch_id: int) -> list[str]:
        with mock.patch.object(store, "_files", wraps=store._files) as files_spy:
            store.append("numbers", spark.range(1), str(batch_id))
        return [call[0] for call in files_spy.mock_calls]

    first_ops, *_, last_ops = map(record_file_operations, range(6))
    assert first_ops == last_ops and not {"names_in", "read_text"} & set(last_ops)


def test_sql_query_by_table_name_returns_current_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), database="stored")
    store.write_table("numbers", spark.range(5))
    store.write_table("numbers", spark.range(1).selectExpr("'one' AS `a.b`"))
    store.append("numbers", spark.range(1).selectExpr("'two' AS `a.b`"), "monday")
    assert_rows_equal(
        spark.sql("SELECT `a.b` FROM stored.numbers"), [("one",), ("two",)]
    )
    store.truncate("numbers", store.read_table("numbers").schema)
    assert (
        spark.table("stored.numbers").dtypes == [("a.b", "string")]
        and spark.table("stored.numbers").isEmpty()
    )


def mock_cluster_session(checkpoint_dir: str | None):
    """Return a mock SparkSession on YARN, since tests cannot start a real cluster."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    assert scratch.new_scratch_path(
        mock_cluster_session("hdfs:///shared"), "tables"
    ).startswith("hdfs:///shared/tables-")


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_cluster_session(None))


def test_read_does_not_shuffle_unchanged_rows_of_large_table(spark, store):
    target_table = keyed_table.KeyedTable(store, "numbers", ["id"], ["version"])
    target_table.start(create_versioned_df(spark, range(1_000_000), 1))
    target_table.merge(create_versioned_df(spark, range(-5, 1000), 2), "newer")
    target_table.merge(create_versioned_df(spark, range(990, 2000), 0), "older")
    counts_df = target_table.read().groupBy("version").count()
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: assert_rows_equal(counts_df, [(1, 999_000), (2, 1005)])
        )
        < 200_000
    )


def test_key_prefilter_preserves_null_keys_and_matches_int_to_bigint(
    table, store, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MIN_SCREENED_ROWS", 1)
    target_table = keyed_table.KeyedTable(store, "numbers", ["id"], ["version"])
    target_table.start(table("id int, version int", [(1, 1), (2, 1), (None, 1)]))
    target_table.merge(
        table("id bigint, version int", [(1, 2), (3, 2), (None, 2)]), "wider"
    )
    assert_rows_equal(
        target_table.read(), [(1, 2), (2, 1), (3, 2), (None, 1), (None, 2)]
    )
