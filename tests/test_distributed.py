"""Test the distributed primitives against pandas and under data skew."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, floor, lit, spark_partition_id

from staylens.distributed import ordering
from staylens.distributed.components import connected_components
from staylens.distributed.correlation import pairwise_correlations
from staylens.distributed.joins import (
    MAX_BROADCAST_BYTES,
    skew_join,
    salted_join,
    broadcast_if_small,
)
from staylens.distributed.quantiles import compute_quantiles
from staylens.distributed.splits import resize_input_splits
from staylens.functions.measures import exact_mean
from staylens.operators.dashboard import listing_days
from staylens.operators.statistics import compute_price_statistics
from tests.support import assert_rows_equal, get_physical_plan, settings, collect_tuples


def records(pdf: pd.DataFrame) -> list[tuple]:
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Generate prices of mixed sign and magnitude, with ties, nulls, a hot key and a single-row group."""
    rng = np.random.default_rng(5)
    prices = np.concatenate(
        [
            rng.normal(0, 10.0 ** rng.integers(-3, 7, 300)),
            rng.integers(-2, 5, 250),
            [np.nan] * 50,
        ]
    )
    keys = [*rng.choice(["hot", "hot", "a", "b"], 598), "unpriced", "unpriced"]
    return pd.DataFrame(
        {"id": range(600), "key": ["lone", *keys[1:]], "price": prices.round(6)}
    )


@pytest.fixture(scope="module")
def rows(table, values):
    return table("id bigint, key string, price double", records(values))


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_on_a_cluster")


def test_quantiles(rows, values, any_size):
    probabilities = {"least": 0, "third": 1 / 3, "p95": 0.95, "greatest": 1}
    expected = (
        values.groupby("key")
        .price.quantile(list(probabilities.values()))
        .unstack()
        .reset_index()
    )
    assert_rows_equal(
        compute_quantiles(rows, ["key"], "price", probabilities), records(expected)
    )


def test_price_statistics(rows, values, any_size):
    expected = values.groupby("key").price.agg(
        ["size", "count", "mean", "median", "min", "max", "std"]
    )
    assert_rows_equal(
        compute_price_statistics(rows, ["key"]), records(expected.reset_index())
    )


def test_ranks(rows, values, any_size):
    expected_per_key = values.assign(
        rank=values.groupby("key").price.rank(ascending=False)
    )
    assert_rows_equal(
        ordering.with_average_rank(rows, "price", "rank", ["key"]),
        records(expected_per_key),
    )
    expected_global = values.assign(
        rank=values.price.rank(ascending=False, method="min")
    )
    assert_rows_equal(
        ordering.rank_by_count(rows, "price", "rank"), records(expected_global)
    )


def test_row_number_and_lag_span_range_buckets(rows, values, as_on_a_cluster):
    bucket = floor(col("id") / 7)
    groups = values.groupby("key")
    expected_row_numbers = values.assign(
        number=groups.cumcount() + 1, size=groups.id.transform("size")
    )
    assert_rows_equal(
        ordering.with_row_number(rows, ["key"], bucket, ["id"], "number"),
        records(expected_row_numbers),
    )
    expected_lag = values.assign(previous=groups.price.shift())
    assert_rows_equal(
        ordering.with_lag(rows, ["key"], bucket, ["id"], "price"), records(expected_lag)
    )


@pytest.mark.parametrize("size", [1000, 10**9])
def test_sort_uses_range_buckets_for_any_input_size(spark, size):
    assert "_band" in get_physical_plan(
        ordering.build_cumulative_histogram(spark.range(size), [], "id")
    )


def test_equal_means_are_bitwise_identical(table):
    groups = {
        "one": [100.1],
        "three": [100.1] * 3,
        "mixed": [100.0, 100.2, 0.1, 200.1],
        "huge": [1e30, 3e30],
    }
    prices_df = table(
        "key string, price double",
        [(key, price) for key, group in groups.items() for price in group],
    )
    means = dict(collect_tuples(prices_df.groupBy("key").agg(exact_mean("price"))))
    assert means == {
        "one": 100.1,
        "three": 100.1,
        "mixed": 100.1,
        "huge": pytest.approx(2e30),
    }


@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_splits_hot_key(spark, nulls_match):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    means_df = skewed_df.groupBy("key").agg(avg("id").alias("mean"))
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }

    def count_hot_key_partitions(joined_df) -> int:
        return len(
            {
                row.task
                for row in joined_df.withColumn("task", spark_partition_id()).collect()
                if row.key == 0
            }
        )

    with settings(spark, low_threshold_conf):
        assert count_hot_key_partitions(skewed_df.join(means_df, "key", "left")) == 1
        assert (
            count_hot_key_partitions(
                skew_join(skewed_df, means_df, ["key"], nulls_match=nulls_match)
            )
            > 1
        )


def test_salted_join_balances_partitions_without_aqe(spark, as_on_a_cluster):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 7)) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS fact")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed_df, lookup_df, "key", spread_by="id")
        rows_per_task = (
            joined_df.withColumn("task", spark_partition_id())
            .toPandas()
            .task.value_counts()
        )
        assert_rows_equal(joined_df, skew_join(skewed_df, lookup_df, ["key"]))
    assert rows_per_task.max() < 1.5 * rows_per_task.mean()


def test_salted_join_distributes_hot_key_with_duplicate_rows(spark, as_on_a_cluster):
    duplicates_df = spark.range(6000, numPartitions=24).selectExpr(
        "id div 5900 AS key", "id div 6000 AS date"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            duplicates_df,
            spark.range(2).selectExpr("id AS key", "-id AS fact"),
            "key",
            spread_by="date",
        )
        assert (
            joined_df.withColumn("task", spark_partition_id())
            .toPandas()
            .task.value_counts()
            .max()
            < 2000
        )


def test_connected_components_with_low_in_memory_edge_limit(spark, table):
    chains = np.split(np.random.default_rng(3).permutation(400), [150])
    edges = [pair for chain in chains for pair in pairwise(chain.tolist())] + [
        (900, node) for node in range(500, 600)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        components_df = connected_components(
            table("a bigint, b bigint", [*edges, (-1, -1)]), edges_in_memory=40
        )
    expected_components = [*chains, [*range(500, 600), 900], [-1]]
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for component in expected_components
            for node in component
        ],
    )


@pytest.mark.parametrize("kind", ["int", "double"])
def test_skew_join_matches_keys_of_different_types(table, kind):
    lookup_df = table("key bigint, fact string", [(1, "one")])
    assert_rows_equal(
        skew_join(table(f"key {kind}", [(1,), (2,)]), lookup_df, ["key"]),
        [(1, "one"), (2, None)],
    )


def test_broadcasts_only_within_size_threshold(rows, as_on_a_cluster):
    def get_join_plan(size_bytes: int) -> str:
        return get_physical_plan(
            rows.join(broadcast_if_small(rows.select("id"), size_bytes), "id")
        )

    assert "Broadcast" in get_join_plan(MAX_BROADCAST_BYTES)
    assert "Broadcast" not in get_join_plan(MAX_BROADCAST_BYTES + 1)


def test_correlations_drop_nulls_pairwise(spark, table):
    rng = np.random.default_rng(2)
    base = rng.normal(size=200)
    pdf = pd.DataFrame(
        {
            "base": base,
            "sparse": np.where(base > 0, base + rng.normal(size=200), np.nan),
            "flat_where_sparse": np.where(base > 0, 0.1, base),
            "narrow": 1e9 + base.round(),
            "constant": 20160104000001.0,
            "absent": np.nan,
        }
    )
    expected = (pdf - pdf.min()).corr().reset_index().melt("index")
    df = table(", ".join(f"{name} double" for name in pdf), records(pdf)).repartition(5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            pairwise_correlations(df, list(pdf), list(pdf)),
            records(expected),
            tolerance=1e-6,
        )


def test_build_listing_days_does_not_sort_calendar(listings, calendar, as_on_a_cluster):
    listing_days_df = listing_days(
        listings.withColumns({"zipcode": lit("98101"), "bedrooms": lit(1)}), calendar
    )
    assert "Sort" not in get_physical_plan(
        listing_days_df
    ) and "Inner, BuildRight" in get_physical_plan(listing_days_df)
    assert_rows_equal(
        listing_days_df.groupBy("id", "price").count(), [(1, 150, 5), (2, 75, 5)]
    )


def test_resize_input_splits_preserves_rows_and_session_config(spark, tmp_path):
    path = str(tmp_path / "nights.parquet")
    calendar = spark.range(40_000).selectExpr(
        "nullif(id % 7, 0) AS listing_id",
        "DATE '1582-10-01' + int(nullif(id % 20, 0)) AS date",
        "get(array('t', 'f', ''), int(id % 4)) AS available",
        "double(nullif(id % 5, 0)) AS price",
    )
    pq.write_table(calendar.toArrow(), path, row_group_size=1000)
    with settings(spark, {"spark.sql.files.openCostInBytes": "3m"}):
        original_conf = spark.conf.getAll
        source_df = spark.read.parquet(path)
        resized_df = resize_input_splits(source_df, rows_per_split=5000)
        assert spark.conf.getAll == original_conf
        assert resize_input_splits(source_df, rows_per_split=40_000) is source_df
    assert resized_df.schema == source_df.schema
    assert_rows_equal(resized_df, calendar)
    assert (
        resized_df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
        <= 10_000
    )
