"""Tests for the batch jobs, run through the CLI where available. The CSV data is synthetic."""

from datetime import date, datetime, timezone

import numpy as np
import pandas as pd
import pytest

from staylens import cli
from staylens.plans import chart_tables, market_report, updates
from staylens.plans.dashboard_tables import refresh_dashboard_tables
from staylens.plans.ingest import ISSUES_TABLE, ingest_tables, replace_calendar
from staylens.queries import loading, report
from staylens.sources.delivery import DATASETS, Delivery
from staylens.sources.schemas import (
    CALENDAR_UPDATES,
    LISTING_UPDATES,
    REQUIRED_LISTING_COLUMNS,
)
from staylens.sources.tables import normalize_types, with_numeric_price
from tests.csv_files import delivered_files, parse_expected_rows
from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    recorded_plans,
    stop_before_publishing,
    collect_tuples,
)

INPUT_FILES = {
    "listings.csv": (
        "id,name,host_id,neighbourhood,latitude,longitude,room_type,price,floor\n"
        '1,"Loft,\nbright",7,Docks,1.5,2.5,Private room,$80.00,3\n'
        "2,Hut,7,Hill,1.5,2.5,Private room,on request\n"
        "3,Barn,7,Hill,1.5,2.5,Private room,$60.00,1,surplus\n"
    ),
    "listings-extra.csv": "id,name,neighbourhood,room_type,price\n4,Tent,Hill,Shared room,$20.00\n",
    "calendar/part-1.csv": "listing_id,date,available,price\n1,2016-07-01,f,\n1,2016-07-02,t,$90.00\n",
    "reviews.csv": "listing_id,id,date\n",
    # These two files are not part of the delivery and must be ignored.
    "calendar_updates.csv": "listing_id,date,available\n1,2016-07-03,f\n",
    "reviews.csv.bak": "listing_id,id,date\n1,1,2015-01-01\n",
}


@pytest.fixture
def csv_folder(tmp_path):
    for name, content in INPUT_FILES.items():
        (tmp_path / "csv" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "csv" / name).write_text(content)
    return str(tmp_path / "csv")


def make_timestamp(month: int, day: int = 1) -> datetime:
    return datetime(2016, month, day, tzinfo=timezone.utc)


def test_ingest_records_issues_and_preserves_tables_with_empty_input(
    spark, csv_folder, store, reviews, caplog
):
    store.write_table("reviews", reviews)
    with stop_before_publishing("listings"), pytest.raises(SimulatedJobFailure):
        cli.main(["ingest", "--input", csv_folder, "--output", store.root])
    assert store.read_table("listings").isEmpty()

    assert_rows_equal(
        ingest_tables(Delivery.in_folder(spark, csv_folder), store),
        [("listings", 2), ("calendar", 2)],
    )
    assert set(store.read_table("listings").columns) == {
        *REQUIRED_LISTING_COLUMNS,
        "floor",
    }
    assert store.read_table("reviews").count() == 5
    expected_issues = [
        ("skipped_file", "host_id,latitude,longitude"),
        ("rejected_record", "3,Barn,7,Hill,1.5,2.5,Private room,$60.00,1,surplus"),
        ("unreadable_price", "on request"),
    ]
    assert_rows_equal(
        store.read_table(ISSUES_TABLE).select("issue", "detail"), expected_issues
    )
    assert "missing host_id,latitude,longitude" in caplog.text

    cli.main(["publish", "--input", store.root, "--output", store.root])
    assert_rows_equal(
        store.read_table("top_neighbourhoods").select("neighbourhood", "avg_occupancy"),
        [("Docks", 0.5)],
    )


def test_analysis_reads_every_file_and_exports_charts(
    csv_folder, store, tmp_path, capsys
):
    (tmp_path / "settings").write_text(f"--input={csv_folder}\n--output={store.root}\n")
    cli.main(["analyse", f"@{tmp_path}/settings", "--top", "1", "--export-charts"])
    assert "Docks" in capsys.readouterr().out
    enriched_df = store.read_table("enrich_listings").select(
        "id", "floor", "occupancy_rate"
    )
    assert_rows_equal(enriched_df, [(1, "3", 0.5), (4, None, None)])
    assert store.read_table("top_neighbourhoods").count() == 1
    assert all(store.parts(name) for name in chart_tables.CHARTS)
    assert_rows_equal(
        store.read_table(ISSUES_TABLE).select("issue"),
        [("rejected_record",), ("unreadable_price",)],
    )


def test_nothing_is_written_without_listings(spark, listings, store, tmp_path, caplog):
    assert (
        market_report.run_market_analysis(
            Delivery.in_folder(spark, str(tmp_path)), store
        ).collect()
        == []
    )
    assert (
        market_report.publish_market_tables(
            listings.limit(0), None, None, store
        ).collect()
        == []
    )
    assert caplog.text.count("no listings") == 2
    assert list(tmp_path.iterdir()) == []


def test_sample_ingest_matches_csv_row_counts(spark, sample):
    def has_required_columns(content: str) -> bool:
        return set(REQUIRED_LISTING_COLUMNS) <= set(
            content.partition("\n")[0].split(",")
        )

    files = {name: delivered_files(sample, name).values() for name in DATASETS}
    files["listings"] = filter(has_required_columns, files["listings"])
    expected = [
        (name, len(parse_expected_rows(contents, name, [])))
        for name, contents in files.items()
    ]
    assert_rows_equal(loading.ingest_tables(spark, sample), expected)


def test_sample_analysis_matches_pandas_reference(spark, sample):
    def load_pandas_df(dataset: str, *columns: str) -> pd.DataFrame:
        rows = parse_expected_rows(
            delivered_files(sample, dataset).values(), dataset, columns
        )
        return pd.DataFrame(rows, columns=columns, dtype=object)

    listings = load_pandas_df("listings", "id", "neighbourhood", "price")
    calendar = load_pandas_df("calendar", "listing_id", "available")
    availability_rates = (
        calendar.available.astype(float).groupby(calendar.listing_id).mean().to_dict()
    )
    priced_pdf = (
        listings.astype({"price": float})
        .query("price > 0")
        .fillna({"neighbourhood": "Unknown"})
    )
    by_neighbourhood = priced_pdf.assign(
        occupancy=1 - priced_pdf.id.map(availability_rates.get).astype(float)
    ).groupby("neighbourhood")
    ranking_pdf = by_neighbourhood.agg(
        price=("price", "mean"), size=("price", "size"), occupancy=("occupancy", "mean")
    )
    ranking_pdf.insert(0, "rank", ranking_pdf.price.round(9).rank(ascending=False))
    top_pdf = ranking_pdf.sort_values(["rank", "neighbourhood"]).head(10).astype(object)
    row_counts = (len(listings), len(calendar), len(load_pandas_df("reviews", "id")))
    market_stats = (
        *row_counts,
        len(priced_pdf),
        priced_pdf.price.mean(),
        priced_pdf.price.median(),
    )
    expected = [
        (*row, *market_stats, "Entire Home")
        for row in top_pdf.where(top_pdf.notna(), None).itertuples()
    ]
    assert_rows_equal(report.market_analysis_run(spark, sample), expected, ordered=True)


def test_report_can_be_rerun_after_failure(listings, calendar, reviews, store):
    with stop_before_publishing("top_neighbourhoods"), pytest.raises(
        SimulatedJobFailure
    ):
        market_report.publish_market_tables(listings, calendar, reviews, store)
    totals_df = market_report.publish_market_tables(listings, calendar, reviews, store)
    assert_rows_equal(
        totals_df,
        [
            ("enrich_listings", 5, 2250),
            ("market_overview", 1, 0.3),
            ("top_neighbourhoods", 4, 692.5),
        ],
    )


def test_skipped_or_failed_chart_does_not_block_other_charts(listings, store, caplog):
    chart_specs = {
        name: chart_tables.CHARTS[name]
        for name in ("price_map_points", "room_type_share")
    }
    chart_specs["broken"] = chart_tables.ChartSpec(
        lambda df: df.selectExpr("1 / (price - price) AS x"), ("price",), "x"
    )
    assert_rows_equal(
        chart_tables.publish_chart_tables(listings, store, chart_specs),
        [("room_type_share", 2, 5)],
    )
    assert "Skipping price_map_points" in caplog.text
    assert "Could not write broken" in caplog.text


def test_dashboard_applies_week_and_zipcode_filters(sample, store):
    week_args = ["--first-week", "2016-03-01", "--last-week", "2016-03-14"]
    cli.main(
        [
            "dashboard",
            "--input",
            sample,
            "--output",
            store.root,
            *week_args,
            "--zipcodes",
            "nowhere",
        ]
    )
    week_starts_df = store.read_table("weekly_calendar_revenue").select("week_start")
    assert_rows_equal(week_starts_df, [(date(2016, 3, 7),), (date(2016, 3, 14),)])
    assert store.read_table("price_by_selected_zipcodes").isEmpty()


def test_query_command_writes_result_table(sample, store):
    cli.main(["query", "price_tier_counts", "--input", sample, "--output", store.root])
    assert store.read_table("price_tier_counts").count() == 4


def test_empty_calendar_load_is_noop(calendar, store):
    replace_calendar(calendar, store)
    assert_rows_equal(
        replace_calendar(calendar.where("price < 0"), store),
        [("2024-01", 10, 7, 3, 1125)],
    )


def test_late_updates_do_not_overwrite_newer_rows_or_undo_deletes(table, store):
    def make_update(
        update_id: int,
        listing_id: int,
        price: str | None,
        scraped_month: int,
        received_month: int,
    ) -> tuple:
        return (
            update_id,
            listing_id,
            price is None,
            *[None] * 6,
            price,
            make_timestamp(scraped_month),
            make_timestamp(received_month),
        )

    on_time_updates = [
        make_update(1, 1, None, scraped_month=2, received_month=2),
        make_update(2, 2, "$20", scraped_month=2, received_month=2),
    ]
    late_updates = [
        make_update(3, 1, "$11", scraped_month=1, received_month=5),
        make_update(4, 2, "$21", scraped_month=1, received_month=8),
    ]
    updates_df = with_numeric_price(
        table(LISTING_UPDATES, on_time_updates + late_updates)
    )
    initial_df = updates_df.where("update_id = 3").withColumnRenamed("listing_id", "id")
    for _ in range(2):
        current_df = updates.upsert_listings(initial_df, updates_df, store)
        assert_rows_equal(
            current_df.select("id", "price", "last_update_id"), [(2, 20, 2)]
        )


def test_calendar_merge_resumes_after_failure_and_picks_up_new_updates(
    table, calendar, store
):
    stay_date = date(2024, 1, 1)
    update_rows = [
        (i, 1, stay_date, "f", f"${i}", make_timestamp(1, i), make_timestamp(2, i))
        for i in (1, 2)
    ]
    updates_df = normalize_types(table(CALENDAR_UPDATES, update_rows))
    with stop_before_publishing("-more-"), pytest.raises(SimulatedJobFailure):
        updates.merge_calendar_updates(calendar, updates_df, store)
    for cutoff_date, latest_update_id in ((date(2016, 2, 1), 1), (None, 2), (None, 2)):
        merged_rows = sorted(
            collect_tuples(
                updates.merge_calendar_updates(
                    calendar, updates_df, store, through=cutoff_date
                )
            )
        )
        assert (len(merged_rows), merged_rows[0]) == (
            10,
            (1, stay_date, False, latest_update_id, latest_update_id),
        )
    assert [
        part.row_count for part in store.parts(f"{updates.CALENDAR_TABLE}.changes")
    ] == [1, 1]


def test_backfill_recomputes_rankings_for_later_months(table, store):
    def make_update(update_id: int, listing_id: int, price: str, month: int) -> tuple:
        return (
            update_id,
            listing_id,
            False,
            None,
            None,
            "Docks",
            None,
            None,
            None,
            price,
            make_timestamp(month),
            make_timestamp(month),
        )

    updates_df = with_numeric_price(
        table(
            LISTING_UPDATES,
            [make_update(1, 1, "$100", 2), make_update(2, 2, "$300", 1)],
        )
    )
    initial_df = updates_df.where("update_id = 1").withColumnRenamed("listing_id", "id")
    updates.refresh_neighbourhood_ranking(
        initial_df, updates_df.where("update_id = 1"), store
    )
    ranking_df = updates.refresh_neighbourhood_ranking(initial_df, updates_df, store)
    assert_rows_equal(
        ranking_df, [(date(2016, month, 1), "Docks", 2, 200, 1) for month in (1, 2)]
    )


@pytest.mark.parametrize(
    "job",
    [
        "publish",
        "charts",
        "dashboard",
        "update listings",
        "update calendar",
        "suggest-prices",
    ],
)
def test_job_exits_before_writing_when_input_path_is_missing(store, tmp_path, job):
    with pytest.raises(SystemExit, match="Found no .*mistyped"):
        cli.main(
            [
                *job.split(),
                "--input",
                str(tmp_path / "mistyped"),
                "--output",
                store.root,
            ]
        )
    assert list(tmp_path.iterdir()) == []


def test_empty_extract_does_not_overwrite_dashboard(listings, calendar, store):
    refresh_dashboard_tables(listings, calendar, store)
    assert refresh_dashboard_tables(listings, calendar.limit(0), store).isEmpty()
    assert store.read_table("listing_days").count() == 10


def test_dashboard_refresh_avoids_sort_merge_join(
    listings, calendar, store, as_on_a_cluster
):
    with recorded_plans() as plans:
        refresh_dashboard_tables(listings, calendar, store)
    assert plans and not any("SortMergeJoin" in plan for plan in plans)
    assert store.read_table("listing_days").count() == 10


def test_highly_compressed_calendar_is_split_across_tasks(
    spark, listings, store, tmp_path
):
    path = str(tmp_path / "calendar.parquet")
    pd.DataFrame({"listing_id": np.arange(5_000_000) % 50}).to_parquet(
        path, row_group_size=100_000
    )
    # Use `available` to pass each row's input partition ID to the extract. One row in ten matches a listing.
    calendar = spark.read.parquet(path).selectExpr(
        "listing_id", "spark_partition_id() AS available"
    )
    refresh_dashboard_tables(listings, calendar, store)
    rows_per_task = (
        store.read_table("listing_days")
        .groupBy("available")
        .count()
        .toPandas()["count"]
        * 10
    )
    assert rows_per_task.sum() == 5_000_000
    assert rows_per_task.max() <= 2_000_000
