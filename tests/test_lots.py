"""Tests that rows packed into batches for a shuffle are unpacked unchanged. The calendar data is synthetic."""

from datetime import date

from pyspark.sql.functions import size

from staylens.distributed.lots import pack_rows, unpack_rows
from staylens.operators.dashboard import listing_days
from staylens.plans.dashboard_tables import EXTRACT_TABLE, refresh_dashboard_tables
from tests.support import assert_rows_equal, settings, measure_shuffle_bytes

LISTINGS_SCHEMA = "id bigint, neighbourhood string, zipcode string, room_type string, bedrooms bigint, price double"
CALENDAR_SCHEMA = "listing_id bigint, date date, available string, price double"


def test_hot_key_is_split_into_bounded_batches(spark):
    df = spark.range(1000, numPartitions=1).selectExpr("'hot' AS key", "id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        packed_df = pack_rows(df, ["id"])
        assert_rows_equal(packed_df.select(size("id")), [(100,)] * 10)
        assert_rows_equal(unpack_rows(packed_df, ["id"]), df)


def test_stored_extract_preserves_nulls_duplicates_and_edge_case_values(
    table, store, as_on_a_cluster
):
    listing_rows = [
        (1, "Docks", "1", "Loft", 1, 80.0),
        (1, None, None, None, None, None),
        (None, "Hill", "2", "Hut", 2, 9.0),
    ]
    edge_cases = [
        (date(1900, 1, 1), "", float("inf")),
        (date(2016, 1, 1), "t", None),
        (None, "t", -1.5),
        (None, None, None),
    ]
    listings = table(LISTINGS_SCHEMA, listing_rows)
    calendar = table(
        CALENDAR_SCHEMA,
        [(listing_id, *values) for listing_id in (1, 7, None) for values in edge_cases]
        * 2,
    ).coalesce(1)
    refresh_dashboard_tables(listings, calendar, store)
    extract_df = store.read_table(EXTRACT_TABLE)
    expected_df = listing_days(listings, calendar)
    assert extract_df.dtypes == expected_df.dtypes and extract_df.count() == 16
    assert_rows_equal(extract_df, expected_df)


def test_dashboard_refresh_shuffles_less_than_half_of_unpacked_bytes(
    spark, table, store, as_on_a_cluster
):
    listings = table(
        LISTINGS_SCHEMA,
        [(listing_id, "Docks", "1", "Loft", 1, 80.0) for listing_id in range(500)],
    )
    calendar = spark.range(500 * 365, numPartitions=2).selectExpr(
        "id div 365 AS listing_id",
        "DATE '2016-01-01' + int(id % 365) AS date",
        "if(hash(id div 20) % 3 = 0, 'f', 't') AS available",
        "double(pmod(hash(id div 10), 200)) AS price",
    )
    original_conf = spark.conf.getAll
    unpacked_bytes = measure_shuffle_bytes(
        spark, lambda: store.write_table("rows", listing_days(listings, calendar))
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: refresh_dashboard_tables(listings, calendar, store)
        )
        < unpacked_bytes / 2
    )
    assert store.row_count(EXTRACT_TABLE) == 500 * 365
    assert spark.conf.getAll == original_conf
