"""Test partial deliveries, custom file names, schema inference and report editions. The CSV contents are synthetic."""

import csv
import io
import re
from datetime import date
from pathlib import Path

import pytest

from staylens import cli
from staylens.operators.cleaning import clean_listings
from staylens.operators.market import price_factors
from staylens.plans.editions import editions
from staylens.plans.stages import run_staged_delivery
from staylens.queries import loading, report
from staylens.sources.delivery import (
    DATASETS,
    ESSENTIAL_COLUMN_TYPES,
    NULL_TOKENS,
    Delivery,
)
from staylens.sources.schemas import REQUIRED_LISTING_COLUMNS
from staylens.sources.store import TableStore
from tests.csv_files import delivered_files, parse_expected_value
from tests.odd_market import generate_edge_case_tables, write_tables
from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    stop_before_publishing,
    collect_tuples,
)

REQUIRED_COLUMNS_HEADER = ",".join(REQUIRED_LISTING_COLUMNS)
LOFT = "1,Loft,7,Docks,1.5,2.5,Private room,$80"
HUT = "2,Hut,7,Hill,1.5,2.5,Private room,$40"


def write_input_files(input_dir: Path, **files: str) -> str:
    input_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (input_dir / f"{name}.csv").write_text(content)
    return str(input_dir)


def test_publish_matches_analyse_without_calendar(store, tmp_path):
    input_dir = write_input_files(
        tmp_path / "csv",
        homes=f"{REQUIRED_COLUMNS_HEADER},availability_365\n{LOFT},146\n{HUT},\n",
    )
    for job in ("ingest", "analyse"):
        cli.main(
            [
                job,
                "--input",
                input_dir,
                "--output",
                store.root,
                "--listings-files",
                "ho*.csv",
            ]
        )
    expected = collect_tuples(store.read_table("market_overview"))
    cli.main(["publish", "--input", store.root, "--output", store.root])
    assert_rows_equal(store.read_table("market_overview"), expected)
    assert store.read_table("market_overview").first().avg_occupancy == pytest.approx(
        0.8
    )


def test_jobs_run_with_only_required_columns_and_no_calendar_prices(store, tmp_path):
    input_dir = write_input_files(
        tmp_path / "csv",
        listings=f"{REQUIRED_COLUMNS_HEADER}\n{LOFT}\n",
        calendar="listing_id,available\n1,f\n1,t\n",
    )
    cli.main(["ingest", "--input", input_dir, "--output", store.root])
    for job in ("publish", "dashboard"):
        cli.main([job, "--input", store.root, "--output", store.root])
    assert_rows_equal(
        store.read_table("enrich_listings").select(
            "occupancy_rate", "avg_calendar_price"
        ),
        [(0.5, None)],
    )
    assert_rows_equal(
        store.read_table("listing_days").select("id", "zipcode", "calendar_price"),
        [(1, None, None)] * 2,
    )


def test_each_stage_publishes_from_all_ingested_data(spark, store, tmp_path, caplog):
    input_dir = write_input_files(
        tmp_path / "csv",
        listings=f"{REQUIRED_COLUMNS_HEADER}\n{LOFT}\n{HUT}\n{HUT},surplus\n",
        reviews="listing_id,id,date\n1,1,2015-01-01\n1,2,2015-01-09\n",
        nights="listing_id,date,available\n1,2016-07-01,f\n1,2016-01-01,f\n1,2016-01-02,t\n",
    )
    ingest_store = TableStore(spark, str(tmp_path / "tables"))
    delivery = Delivery.in_folder(spark, input_dir, {"calendar": "n*"})
    stages_df = run_staged_delivery(
        delivery, ingest_store, store, ["reviews", "listings", "calendar"]
    )
    assert_rows_equal(
        stages_df,
        [
            (2, 4, 2, 60, "Docks", 0, "none", 0, 2),
            (3, 7, 2, 60, "Docks", 2 / 3, "calendar", 100, 2),
        ],
    )
    assert "no listings" in caplog.text
    assert_rows_equal(
        ingest_store.read_table("ingest_issues").select("dataset", "issue"),
        [("listings", "rejected_record")],
    )


def test_staged_delivery_on_sample_data(spark, sample):
    stages_pdf = report.staged_delivery_run(spark, sample).toPandas()
    row_counts = dict(collect_tuples(loading.ingest_tables(spark, sample)))
    assert stages_pdf.stored_rows.diff().tolist()[1:] == [
        row_counts["reviews"],
        row_counts["calendar"],
    ]
    assert stages_pdf.occupancy_source.tolist() == [
        "availability_365",
        "availability_365",
        "calendar",
    ]
    assert stages_pdf.avg_review_frequency.isna().tolist() == [True, False, False]


def test_undeclared_column_types_are_inferred_from_all_values(spark, store, tmp_path):
    def load_listings(*records: str):
        lines = [f"{REQUIRED_COLUMNS_HEADER},zipcode,floor,huge,mixed,blank", *records]
        cli.main(
            [
                "catalog",
                "--input",
                write_input_files(tmp_path / "csv", listings="\n".join(lines)),
                "--output",
                store.root,
            ]
        )
        return spark.sql(
            "SELECT price, zipcode, floor, huge, mixed, blank FROM delivery.listings"
        )

    df = load_listings(
        f"{LOFT},007, 3 ,9223372036854775808,1 ,NA", f"{HUT},008,,-1e2,one,"
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "double",
        "string",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert_rows_equal(
        df, [(80, "007", 3, 2.0**63, "1 ", None), (40, "008", None, -100, "one", None)]
    )
    assert_rows_equal(
        price_factors(clean_listings(df)), [("floor", 1.0), ("huge", 1.0)]
    )
    assert dict(load_listings(f"{LOFT},007,top").dtypes)["floor"] == "string"
    assert_rows_equal(load_listings().select("floor"), [("top",)])


def test_data_dictionary_on_sample_data(spark, sample):
    def infer_type_and_parse(
        dataset: str, column: str, cells: list[str]
    ) -> tuple[str, list]:
        if dtype := ESSENTIAL_COLUMN_TYPES[dataset].get(column):
            values = [parse_expected_value(dataset, column, cell) for cell in cells]
            return {"money": "double", "flag": "boolean"}.get(dtype, dtype), [
                value for value in values if value is not None
            ]
        if cells and all(
            re.fullmatch(r" *-?[0-9]+ *", cell) and -(2**63) <= int(cell) < 2**63
            for cell in cells
        ):
            return "bigint", list(map(int, cells))
        if all(
            re.fullmatch(r" *-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)? *", cell)
            for cell in cells
        ):
            return "double", list(map(float, cells))
        return "string", cells

    expected = []
    for dataset in DATASETS:
        required_columns = set(
            REQUIRED_LISTING_COLUMNS if dataset == "listings" else ()
        )
        readers = [
            csv.DictReader(io.StringIO(text, newline=""))
            for text in delivered_files(sample, dataset).values()
        ]
        readers = [
            reader for reader in readers if required_columns <= set(reader.fieldnames)
        ]
        records = [
            record for reader in readers for record in reader if None not in record
        ]
        for column in {name for reader in readers for name in reader.fieldnames}:
            cells = [
                record[column]
                for record in records
                if (record.get(column) or "") not in NULL_TOKENS
            ]
            dtype, values = infer_type_and_parse(dataset, column, cells)
            min_max = (
                (float(min(values)), float(max(values)))
                if values and dtype in ("bigint", "double")
                else (None, None)
            )
            expected.append(
                (
                    dataset,
                    column,
                    dtype,
                    len(records),
                    len(records) - len(values),
                    len(set(values)),
                    *min_max,
                )
            )
    assert_rows_equal(loading.catalog_delivery(spark, sample), expected)


def test_failed_refresh_resumes_without_rewriting_earlier_editions(store, tmp_path):
    input_dir = write_tables(generate_edge_case_tables(), tmp_path / "scrapes")
    command = [
        "refresh",
        "--input",
        input_dir,
        "--output",
        store.root,
        "--storage",
        str(tmp_path / "current"),
    ]
    with stop_before_publishing("more-rows/2016-04-01"), pytest.raises(
        SimulatedJobFailure
    ):
        cli.main(command)
    [(first_quarter, first_edition)] = editions(store).items()
    original_files = first_edition.read_table("enrich_listings").inputFiles()

    for _ in range(2):
        cli.main(command)
    assert [
        row.quarter_start
        for row in store.read_table("editions").sort("quarter_start").collect()
    ] == [date(2016, month, 1) for month in (1, 4, 7)]
    assert (
        editions(store)[first_quarter].read_table("enrich_listings").inputFiles()
        == original_files
    )
    assert all(
        edition.row_count("market_overview") and edition.row_count("top_neighbourhoods")
        for edition in editions(store).values()
    )
