"""Publish the market report in stages as each dataset of a delivery arrives."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit

from staylens.operators.columns import existing_columns, with_missing_as_null
from staylens.plans.ingest import ingest_tables
from staylens.plans.market_report import NO_LISTINGS_MESSAGE, write_report
from staylens.sources.delivery import DATASETS, Delivery
from staylens.sources.store import TableStore
from staylens.sources.tables import create_empty_df

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("listings", "reviews", "calendar")

# Enriched columns the overview can derive occupancy from, in priority order, mapped to their source labels.
_OCCUPANCY_SOURCES = {
    "occupancy_rate": "calendar",
    "availability_365": "availability_365",
}
_STAGE_SUMMARY_SCHEMA = """stage int, stored_rows bigint, total_listings bigint, avg_price double, top_neighborhood string,
    avg_occupancy double, occupancy_source string, seasonal_premium double, avg_review_frequency double"""


def run_staged_delivery(
    delivery: Delivery,
    storage: TableStore,
    output: TableStore,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
    top_n: int = 10,
) -> DataFrame:
    """Ingest each dataset in order, republish the report from all stored data and return one row per ``stage``.

    Enriched columns are omitted if their source table has never been stored. Until a calendar exists,
    occupancy falls back to the listings' reported availability, as recorded in ``occupancy_source``.
    A stage with no stored listings publishes nothing and is omitted from the result.
    """
    summaries = []
    for stage, dataset in enumerate(arrival_order, 1):
        ingest_tables(delivery, storage, [dataset])
        if not storage.row_count("listings"):
            log.warning(NO_LISTINGS_MESSAGE)
            continue
        write_report(*map(storage.read_if_stored, DATASETS), output, top_n)
        summaries.append(
            _summarize_stage(stage, sum(map(storage.row_count, DATASETS)), output)
        )
    return reduce(
        DataFrame.union, summaries, create_empty_df(output.spark, _STAGE_SUMMARY_SCHEMA)
    )


def _summarize_stage(
    stage: int, stored_row_count: int, output: TableStore
) -> DataFrame:
    enriched = with_missing_as_null(
        output.read_table("enrich_listings"), review_frequency="double"
    )
    occupancy_sources = [
        _OCCUPANCY_SOURCES[name]
        for name in existing_columns(enriched, *_OCCUPANCY_SOURCES)
    ]
    return output.read_table("market_overview").select(
        lit(stage),
        lit(stored_row_count),
        "total_listings",
        "avg_price",
        "top_neighborhood",
        "avg_occupancy",
        lit(occupancy_sources[0] if occupancy_sources else "none"),
        "seasonal_premium",
        enriched.agg(avg("review_frequency")).scalar(),
    )
