"""Publish the market report's chart data, one table per chart."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from staylens.operators import charts
from staylens.operators.columns import has_columns, existing_columns
from staylens.plans.publishing import compute_control_totals, run_concurrently
from staylens.scratch import checkpoint
from staylens.sources.store import TableStore

log = logging.getLogger(__name__)


class ChartSpec(NamedTuple):
    """A chart table's builder function, required input columns and control total column."""

    build: Callable[[DataFrame], DataFrame]
    needs: tuple[str, ...]
    control_column: str


CHARTS = {
    "price_map_points": ChartSpec(
        charts.price_map_points, ("latitude", "longitude", "price"), "price"
    ),
    "reviews_price_points": ChartSpec(
        charts.reviews_price_points, ("number_of_reviews", "price"), "number_of_reviews"
    ),
    "price_histogram": ChartSpec(charts.price_histogram, ("price",), "listing_count"),
    "availability_histogram": ChartSpec(
        charts.availability_histogram, ("availability_365",), "listing_count"
    ),
    "density_curve": ChartSpec(charts.density_curve, ("price",), "scaled_density"),
    "room_type_share": ChartSpec(
        charts.room_type_share, ("room_type",), "listing_count"
    ),
    "price_box_stats": ChartSpec(
        charts.price_box_stats, ("room_type", "price"), "outlier_count"
    ),
    "price_tier_counts": ChartSpec(
        charts.price_tier_counts, ("price",), "listing_count"
    ),
    "neighbourhood_price_bars": ChartSpec(
        charts.neighbourhood_price_bars, ("neighbourhood", "price"), "avg_price"
    ),
}


def publish_chart_tables(
    listings: DataFrame, store: TableStore, specs: Mapping[str, ChartSpec] = CHARTS
) -> DataFrame:
    """Overwrite each chart table using the cleaned listings and return the control totals.

    Charts with missing input columns are skipped. A failed chart is logged and keeps its existing
    table without blocking the others. Skipped and failed charts are omitted from the result.
    """
    input_columns = {"id", "price_category"}.union(
        *[spec.needs for spec in specs.values()]
    )
    listings = checkpoint(
        listings.select(*existing_columns(listings, *sorted(input_columns)))
    )

    def publish_chart(name: str) -> bool:
        spec = specs[name]
        if not has_columns(listings, *spec.needs):
            log.warning(
                "Skipping %s, which needs the columns %s.", name, ", ".join(spec.needs)
            )
            return False
        try:
            store.write_table(name, spec.build(listings), allow_empty=True)
        except Exception:
            log.exception("Could not write %s.", name)
            return False
        return True

    written = run_concurrently(
        store.spark, {name: partial(publish_chart, name) for name in specs}
    )
    return compute_control_totals(
        store,
        {name: spec.control_column for name, spec in specs.items() if written[name]},
    )
