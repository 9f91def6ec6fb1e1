"""Compute a like-for-like daily price index that controls for the mix of available listings.

Log prices are fitted with listing and date fixed effects. Eliminating the listing effects
leaves one equation per date::

    (diag(available listings per date) - overlap) @ effects = summed deviations from listing means

where ``overlap[d, e]`` sums ``1 / nights`` over the listings available on both dates. Every term is a
sum over listings, so Spark aggregates them once into a sparse table of date pairs, whose size
depends only on the dates. The system is solved on the driver from that table.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    inline,
    log,
    struct,
    unix_date,
)

from staylens.distributed.tasks import register_pickle_by_value
from staylens.operators.nights import deduplicate_nights
from staylens.scratch import checkpoint
from staylens.sources.tables import create_small_df

register_pickle_by_value(__name__)

_LISTINGS_PER_BLOCK = 2048
_DATES_PER_BLOCK = 512
_TOLERANCE = 1e-12
_SCHEMA = "day int, listing_count bigint, price_index double"

OverlapOperator = Callable[[np.ndarray], np.ndarray]


def daily_price_index(calendar: DataFrame) -> DataFrame:
    """Return each date's count of available, priced listings and its price index (earliest date = 100).

    The index is null for dates not connected to the earliest date by a chain of shared listings.
    """
    price_series = checkpoint(_build_price_series(calendar))
    daily_totals = (
        price_series.select(inline("nights"))
        .groupBy("day")
        .agg(count("*").alias("listings"), F.sum("deviation").alias("deviations"))
        .toArrow()
        .sort_by("day")
    )
    days, listing_counts, deviations = (
        column.to_numpy() for column in daily_totals.columns
    )
    index_values = []
    if len(days):
        effects = _solve_date_effects(
            _build_overlap_operator(price_series, days), listing_counts, deviations
        )
        index_values = [
            None if np.isnan(effect) else 100 * np.exp(effect) for effect in effects
        ]
    index_df = create_small_df(
        calendar.sparkSession,
        zip(days, listing_counts, index_values, strict=True),
        _SCHEMA,
    )
    return index_df.select(
        date_from_unix_date("day").alias("date"), "listing_count", "price_index"
    )


def _build_price_series(calendar: DataFrame) -> DataFrame:
    """Collect each listing's available ``nights``, deduplicated by date, with their demeaned log prices."""
    return (
        deduplicate_nights(calendar.where("available"), by_listing=True)
        .where(col("price") > 0)
        .select(
            "listing_id",
            unix_date("date").alias("day"),
            log("price").alias("log_price"),
        )
        .groupBy("listing_id")
        .agg(
            collect_list(struct("day", "log_price")).alias("nights"),
            avg("log_price").alias("mean"),
        )
        .selectExpr(
            "transform(nights, n -> struct(n.day AS day, n.log_price - mean AS deviation)) AS nights"
        )
    )


def _build_overlap_operator(
    price_series: DataFrame, days: np.ndarray
) -> OverlapOperator:
    """Return a function that multiplies a vector by the overlap matrix, storing only its upper triangle."""
    entries = (
        price_series.select(col("nights.day").alias("days"))
        .mapInArrow(_compute_overlap_entries, "earlier int, later int, weight double")
        .groupBy("earlier", "later")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    rows, columns = (
        np.searchsorted(days, entries[name].to_numpy()) for name in ("earlier", "later")
    )
    weights = entries["weight"].to_numpy() / np.where(rows == columns, 2, 1)

    def matvec(vector: np.ndarray) -> np.ndarray:
        upper_product = np.bincount(rows, weights * vector[columns], len(days))
        return upper_product + np.bincount(columns, weights * vector[rows], len(days))

    return matvec


def _compute_overlap_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial overlap entries for each block of listings, using matrix products over that block's dates."""
    for batch in batches:
        for listing_offset in range(0, len(batch), _LISTINGS_PER_BLOCK):
            day_lists = batch["days"].slice(listing_offset, _LISTINGS_PER_BLOCK)
            night_counts = day_lists.value_lengths().to_numpy()
            days, day_indices = np.unique(
                day_lists.flatten().to_numpy(), return_inverse=True
            )
            is_available = np.zeros((len(days), len(day_lists)))
            is_available[
                day_indices, np.repeat(np.arange(len(day_lists)), night_counts)
            ] = 1
            for day_offset in range(0, len(days), _DATES_PER_BLOCK):
                weights = np.triu(
                    (
                        is_available[day_offset : day_offset + _DATES_PER_BLOCK]
                        / night_counts
                    )
                    @ is_available[day_offset:].T
                )
                rows, columns = np.nonzero(weights)
                entries = [
                    days[day_offset + rows],
                    days[day_offset + columns],
                    weights[rows, columns],
                ]
                yield pa.record_batch(entries, ["earlier", "later", "weight"])


def _solve_date_effects(
    overlap: OverlapOperator, listing_counts: np.ndarray, deviations: np.ndarray
) -> np.ndarray:
    """Solve by preconditioned conjugate gradients with the first effect fixed at 0; disconnected dates get NaN."""
    is_connected = _connected_to_first(overlap, len(listing_counts))
    free_mask = is_connected & (np.arange(len(listing_counts)) > 0)
    effects = np.zeros(len(listing_counts))
    residual = deviations * free_mask
    direction = residual / listing_counts
    error = initial_error = residual @ direction
    while error > initial_error * _TOLERANCE**2:
        matvec_product = (listing_counts * direction - overlap(direction)) * free_mask
        step_size = error / (direction @ matvec_product)
        effects += step_size * direction
        residual -= step_size * matvec_product
        error, previous_error = residual @ (residual / listing_counts), error
        direction = residual / listing_counts + direction * (error / previous_error)
    return np.where(is_connected, effects, np.nan)


def _connected_to_first(overlap: OverlapOperator, num_dates: int) -> np.ndarray:
    reachable = np.arange(num_dates) == 0
    while (expanded := overlap(reachable.astype(float)) > 0).sum() > reachable.sum():
        reachable = expanded
    return reachable
