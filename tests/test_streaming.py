"""Streaming results must match batch results regardless of batch boundaries, ordering, duplicates or restarts."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from staylens import cli
from staylens.sources.schemas import REVIEWS
from staylens.streaming import market_jobs
from staylens.streaming.runner import read_stream
from tests.odd_market import generate_edge_case_tables, write_tables
from tests.support import assert_rows_equal

# Maps each job to its query name and the last table written in each micro-batch.
JOBS = {
    "calendar-ingest": ("stream_calendar_ingest", "quarantined_calendar_updates/"),
    "occupancy": ("stream_current_occupancy", "current_occupancy.changes/"),
    "booking-pace": ("stream_booking_pace", "booking_pace_sightings.changes/"),
    "review-activity": ("stream_review_activity", "review_activity.changes/"),
    "weekly-revenue": ("stream_weekly_revenue", "weekly_revenue.changes/"),
    "price-advice": ("stream_price_advice", "price_advice/"),
}


def test_pathological_regex_does_not_stall_stream(store, tmp_path):
    tables = {
        name: arrow_table
        for name, arrow_table in generate_edge_case_tables().items()
        if name in ("listings", "price_probes")
    }
    patterns = pa.array(["(((.*)*)*)*z", "room"] * (len(tables["price_probes"]) // 2))
    tables["price_probes"] = (
        tables["price_probes"]
        .drop_columns("room_type")
        .append_column("room_type", patterns)
    )
    cli.main(
        [
            "stream",
            "price-advice",
            "--input",
            write_tables(tables, tmp_path),
            "--output",
            store.root,
        ]
    )
    assert store.row_count("price_advice") == len(patterns)


def test_review_micro_batch_writes_one_file_per_partition(
    spark, table, store, tmp_path
):
    # Synthetic reviews, each delivered twice. Some have a null listing_id, id or date.
    review_date = date(2016, 1, 1)
    path = str(tmp_path / "reviews.parquet")
    reviews = [(i, i, review_date) for i in range(100)] + [
        (None, 100, review_date),
        (101, None, review_date),
        (102, 102, None),
    ]
    table(
        REVIEWS, [(*review, None, None, None) for review in reviews * 2]
    ).write.parquet(path)
    market_jobs.start_review_activity(
        read_stream(spark, path, "reviews"), store
    ).awaitTermination()

    [part] = store.parts("review_activity.changes")
    assert [len(list(Path(folder).glob("*.parquet"))) for folder in part.folders] == [
        1
    ] * 8
    single_review_rows = [
        (listing_id, 1, review_date, review_date, 1.0, 1.0)
        for listing_id in [*range(100), None]
    ]
    edge_case_rows = [
        (101, 0, review_date, review_date, 1.0, 0.0),
        (102, 1, None, None, None, None),
    ]
    assert_rows_equal(
        market_jobs.current_review_activity(store), single_review_rows + edge_case_rows
    )


def test_deduplication_does_one_state_store_lookup_per_new_review(
    spark, table, store, tmp_path
):
    # Synthetic reviews for a single listing.
    path = str(tmp_path / "reviews.parquet")
    table(
        REVIEWS, [(1, review_id, None, None, None, None) for review_id in range(1000)]
    ).write.parquet(path)
    query = market_jobs.start_review_activity(
        read_stream(spark, path, "reviews"), store
    )
    query.awaitTermination()
    [dedupe_operator] = [
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    ]
    assert 1000 <= dedupe_operator.customMetrics["rocksdbGetCount"] < 1100
