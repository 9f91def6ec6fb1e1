"""Command-line interface with one subcommand per job."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from staylens import queries
from staylens.models.prediction import PriceModel, price_prediction
from staylens.operators import dashboard
from staylens.operators.cleaning import clean_listings
from staylens.plans import updates
from staylens.plans.chart_tables import publish_chart_tables
from staylens.plans.dashboard_tables import refresh_dashboard_tables
from staylens.plans.editions import ScrapeTables, refresh_market_report
from staylens.plans.ingest import build_data_dictionary, ingest_tables
from staylens.plans.market_report import run_market_analysis, publish_market_tables
from staylens.plans.stages import ARRIVAL_ORDER, run_staged_delivery
from staylens.scratch import temporary_steps
from staylens.session import build_session
from staylens.sources import schemas
from staylens.sources.delivery import (
    DATASETS,
    ESSENTIAL_COLUMN_TYPES,
    Delivery,
    TypingPolicy,
)
from staylens.sources.files import HadoopFiles
from staylens.sources.store import TableStore
from staylens.sources.tables import (
    create_empty_df,
    read_raw,
    table_path,
    normalize_types,
)
from staylens.streaming import calendar_jobs, market_jobs
from staylens.streaming.runner import read_stream

Settings = argparse.Namespace
Command = Callable[[Settings, TableStore], DataFrame]

# "declared" reads undeclared columns as strings, "extended" infers their types, and "inferred" infers nearly all types.
TYPE_INFERENCE_MODES = {
    "declared": TypingPolicy(),
    "extended": TypingPolicy(infer=True),
    "inferred": TypingPolicy(infer=True, kinds=ESSENTIAL_COLUMN_TYPES),
}

UPDATE_JOBS = {
    "listings": (updates.upsert_listings, "listings", "listing_updates"),
    "calendar": (updates.merge_calendar_updates, "calendar", "calendar_updates"),
    "ranking": (updates.refresh_neighbourhood_ranking, "listings", "listing_updates"),
}

# Maps each streaming job to (source table, start function, result reader).
STREAM_JOBS = {
    "calendar-ingest": (
        "calendar_updates",
        calendar_jobs.start_calendar_ingest,
        calendar_jobs.ingest_outcomes,
    ),
    "occupancy": (
        "calendar_updates",
        calendar_jobs.start_current_occupancy,
        calendar_jobs.current_occupancy,
    ),
    "booking-pace": (
        "calendar_updates",
        calendar_jobs.start_booking_pace,
        calendar_jobs.booking_pace,
    ),
    "review-activity": (
        "reviews",
        market_jobs.start_review_activity,
        market_jobs.current_review_activity,
    ),
    "weekly-revenue": (
        "calendar",
        market_jobs.start_weekly_revenue,
        market_jobs.current_weekly_revenue,
    ),
    "price-advice": (
        "price_probes",
        market_jobs.start_price_advice,
        market_jobs.given_price_advice,
    ),
}
STREAMS_WITH_LISTINGS = ("weekly-revenue", "price-advice")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    settings = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staylens").setLevel(
        logging.WARNING if settings.quiet else logging.INFO
    )
    spark = build_session(
        f"staylens {settings.command}", settings.master, dict(settings.conf)
    )
    store = TableStore(spark, settings.output, settings.database)
    with temporary_steps(spark):
        settings.run(settings, store).show(settings.show, truncate=False)


def _ingest(settings: Settings, store: TableStore) -> DataFrame:
    """Validate a folder of CSV files and replace the stored listings, calendar and reviews."""
    return ingest_tables(_load_input_dataset(settings, store), store)


def _register_tables(settings: Settings, store: TableStore) -> DataFrame:
    """Load CSV files into catalog tables with inferred schemas, and build a data dictionary."""
    ingest_tables(_load_input_dataset(settings, store), store)
    return build_data_dictionary(store)


def _analyse(settings: Settings, store: TableStore) -> DataFrame:
    """Build enriched listings, the overview and the ranking from a folder of CSV files."""
    return run_market_analysis(
        _load_input_dataset(settings, store),
        store,
        settings.top,
        settings.export_charts,
    )


def _ingest_in_stages(settings: Settings, store: TableStore) -> DataFrame:
    """Ingest datasets sequentially, and publish the market report after each."""
    storage = TableStore(store.spark, settings.storage)
    return run_staged_delivery(
        _load_input_dataset(settings, store),
        storage,
        store,
        settings.datasets,
        settings.top,
    )


def _publish(settings: Settings, store: TableStore) -> DataFrame:
    """Publish enriched listings, the overview and the ranking from stored tables."""
    optional_tables = [
        _read_optional_table(settings, store, name) for name in ("calendar", "reviews")
    ]
    return publish_market_tables(
        _read_input_table(settings, store, "listings"),
        *optional_tables,
        store,
        settings.top,
    )


def _refresh_quarterly(settings: Settings, store: TableStore) -> DataFrame:
    """Merge newer scrapes by quarter, and publish a market report for each quarter."""
    optional_tables = [
        _read_input_table(settings, store, name, required=False)
        for name in ScrapeTables._fields[1:]
    ]
    scrapes = ScrapeTables(
        _read_input_table(settings, store, "listings"), *optional_tables
    )
    return refresh_market_report(
        scrapes, TableStore(store.spark, settings.storage), store, settings.top
    )


def _export_chart_tables(settings: Settings, store: TableStore) -> DataFrame:
    """Write the source table for each chart in the market report."""
    return publish_chart_tables(
        clean_listings(_read_input_table(settings, store, "listings")), store
    )


def _rebuild_dashboard(settings: Settings, store: TableStore) -> DataFrame:
    """Rebuild the dashboard's extract and sheets."""
    tables = [
        _read_input_table(settings, store, name) for name in ("listings", "calendar")
    ]
    return refresh_dashboard_tables(
        *tables, store, settings.zipcodes, settings.first_week, settings.last_week
    )


def _run_update_job(settings: Settings, store: TableStore) -> DataFrame:
    """Update the stored listings, calendar or monthly ranking from newer scrapes."""
    job, *table_names = UPDATE_JOBS[settings.table]
    return job(
        *[_read_input_table(settings, store, name) for name in table_names],
        store,
        through=settings.through,
    )


def _run_streaming_job(settings: Settings, store: TableStore) -> DataFrame:
    """Run a streaming job until it has caught up or, with --every, until it is stopped."""
    table_name, start_query, read_result = STREAM_JOBS[settings.job]
    sources = [
        read_stream(
            store.spark,
            table_path(settings.input, table_name),
            table_name,
            settings.files_per_batch,
        )
    ]
    if settings.job in STREAMS_WITH_LISTINGS:
        sources.append(_read_input_table(settings, store, "listings"))
    start_query(*sources, store, settings.every).awaitTermination()
    return read_result(store)


def _suggest_prices(settings: Settings, store: TableStore) -> DataFrame:
    """Suggest a price for every listing, training and saving the model unless --reuse-model is set."""
    listings = _read_input_table(settings, store, "listings")
    if settings.reuse_model:
        suggestions = (
            PriceModel.load(store).predict(listings).select("id", "predicted_price")
        )
    else:
        suggestions = price_prediction(listings, store)
    store.write_table("suggested_prices", suggestions)
    return store.read_table("suggested_prices")


def _run_query(settings: Settings, store: TableStore) -> DataFrame:
    """Run a predefined query on a folder of Parquet tables and store its result."""
    store.write_table(
        settings.name,
        queries.get_queries()[settings.name](store.spark, settings.input),
        allow_empty=True,
    )
    return store.read_table(settings.name)


def _load_input_dataset(settings: Settings, store: TableStore) -> Delivery:
    file_patterns = {
        name: pattern
        for name in DATASETS
        if (pattern := getattr(settings, f"{name}_files"))
    }
    return Delivery.in_folder(
        store.spark, settings.input, file_patterns, TYPE_INFERENCE_MODES[settings.types]
    )


def _read_input_table(
    settings: Settings, store: TableStore, name: str, required: bool = True
) -> DataFrame:
    """Read a typed table from ``--input``. Exit before any writes if a required table is missing or empty."""
    df = _read_optional_table(settings, store, name)
    if df is None and required:
        raise SystemExit(f"Found no {name} in {settings.input}; nothing was written.")
    return (
        normalize_types(create_empty_df(store.spark, schemas.SCHEMA_BY_TABLE[name]))
        if df is None
        else df
    )


def _read_optional_table(
    settings: Settings, store: TableStore, name: str
) -> DataFrame | None:
    """Read ``<table>.parquet`` or an ingested table from ``--input``. Return None if there are no rows."""
    if HadoopFiles(store.spark, settings.input).exists(
        table_path(settings.input, name)
    ):
        df = read_raw(store.spark, settings.input, name)
    else:
        df = TableStore(store.spark, settings.input).read_table(name)
    return None if df.isEmpty() else normalize_types(df)


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staylens",
        description="Short-term-rental market analytics on Spark.",
        epilog="Pass @FILE to read further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        command_parser.add_argument(
            "--input", required=True, help="folder to read from"
        )
        command_parser.add_argument(
            "--output", required=True, help="folder of the table store to write to"
        )
        command_parser.add_argument(
            "--database",
            help="also name the written tables DATABASE.TABLE in Spark's catalog",
        )
        command_parser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        command_parser.add_argument(
            "--conf",
            type=_parse_spark_conf,
            action="append",
            default=[],
            help="Spark KEY=VALUE",
        )
        command_parser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        command_parser.add_argument(
            "--quiet", action="store_true", help="log warnings only"
        )
        return command_parser

    parse_date = datetime.date.fromisoformat
    ingest_parser = add_command("ingest", _ingest)
    catalog_parser = add_command("catalog", _register_tables)
    stage_parser = add_command("stage", _ingest_in_stages)
    analyse_parser = add_command("analyse", _analyse)
    publish_parser = add_command("publish", _publish)
    refresh_parser = add_command("refresh", _refresh_quarterly)
    for load_parser in (ingest_parser, catalog_parser, stage_parser, analyse_parser):
        load_parser.add_argument(
            "--types",
            choices=TYPE_INFERENCE_MODES,
            default="declared",
            help="where column types come from",
        )
        for name in DATASETS:
            load_parser.add_argument(
                f"--{name}-files",
                metavar="GLOB",
                help=f"the {name} files within --input",
            )
    catalog_parser.set_defaults(database="delivery", types="inferred")
    stage_parser.add_argument(
        "--datasets",
        nargs="+",
        choices=DATASETS,
        default=ARRIVAL_ORDER,
        help="what has arrived",
    )
    analyse_parser.add_argument(
        "--export-charts", action="store_true", help="also write the chart tables"
    )
    for report_parser in (analyse_parser, publish_parser, stage_parser, refresh_parser):
        report_parser.add_argument(
            "--top", type=int, default=10, help="neighbourhoods in the ranking"
        )
    for job_parser in (stage_parser, refresh_parser):
        job_parser.add_argument(
            "--storage",
            required=True,
            help="folder of the stored listings, calendar and reviews",
        )
    add_command("charts", _export_chart_tables)

    dashboard_parser = add_command("dashboard", _rebuild_dashboard)
    dashboard_parser.add_argument(
        "--zipcodes",
        nargs="+",
        default=dashboard.MAP_ZIPCODES,
        help="zip codes on the map",
    )
    dashboard_parser.add_argument(
        "--first-week",
        type=parse_date,
        default=dashboard.FIRST_WEEK,
        help="earliest week start",
    )
    dashboard_parser.add_argument(
        "--last-week",
        type=parse_date,
        default=dashboard.LAST_WEEK,
        help="latest week start",
    )

    update_parser = add_command("update", _run_update_job)
    update_parser.add_argument("table", choices=UPDATE_JOBS)
    update_parser.add_argument(
        "--through",
        type=parse_date,
        help="use only the updates received up to this UTC day",
    )

    stream_parser = add_command("stream", _run_streaming_job)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="limit on the files read in one batch"
    )

    suggest_parser = add_command("suggest-prices", _suggest_prices)
    suggest_parser.add_argument(
        "--reuse-model",
        action="store_true",
        help="score with the model saved in --output",
    )
    add_command("query", _run_query).add_argument(
        "name",
        choices=sorted(queries.get_queries()),
        metavar="NAME",
        help="%(choices)s",
    )
    return parser
