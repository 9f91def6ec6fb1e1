"""Occupancy metrics derived from the calendar. Every unavailable night counts as booked.

Each operator pre-aggregates the calendar per listing before joining it to the listings, so skew
from listings with very many rows affects only the first aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    lead,
    lit,
    shiftleft,
    shiftrightunsigned,
    try_divide,
    unix_date,
    when,
)

from staylens.functions.dates import month_start
from staylens.functions.measures import (
    SUMMER_MONTHS,
    WINTER_MONTHS,
    flush_to_zero,
    mean_from_subtotals,
    occupancy_rate,
    positive_or_null,
    weighted_count,
)
from staylens.operators.columns import has_columns, join_neighbourhood
from staylens.operators.nights import FLAG_BLOCKS, is_bit_set, build_night_bitmasks

# Column holding the number of calendar rows that each pre-aggregated row represents.
SUBTOTAL_COUNT_COLUMN = "staylens_summed_rows"


def compute_listing_occupancy(
    calendar: DataFrame,
    summer_months: Sequence[int] = SUMMER_MONTHS,
    winter_months: Sequence[int] = WINTER_MONTHS,
) -> DataFrame:
    """Compute overall and seasonal occupancy, mean price and the count of non-null dates per listing.

    Duplicate rows are counted. ``calendar`` may also be the output of :func:`preaggregate_occupancy`
    for the same seasons.
    """
    weight_col = (
        SUBTOTAL_COUNT_COLUMN if has_columns(calendar, SUBTOTAL_COUNT_COLUMN) else None
    )
    return calendar.groupBy("listing_id").agg(
        occupancy_rate(weight=weight_col).alias("occupancy_rate"),
        mean_from_subtotals(col("price"), weight_col).alias("avg_calendar_price"),
        weighted_count(col("date"), weight_col).alias("calendar_days"),
        occupancy_rate(summer_months, weight_col).alias("summer_occupancy"),
        occupancy_rate(winter_months, weight_col).alias("winter_occupancy"),
    )


def preaggregate_occupancy(
    calendar: DataFrame,
    summer_months: Sequence[int] = SUMMER_MONTHS,
    winter_months: Sequence[int] = WINTER_MONTHS,
) -> DataFrame:
    """Pre-aggregate the calendar to a few rows per listing, preserving :func:`compute_listing_occupancy` results.

    Rows are grouped by listing, season, availability and whether the price is null. Each group keeps
    its earliest date, the sum of its prices and its row count in ``SUBTOTAL_COUNT_COLUMN``.
    """
    month = F.month("date")
    return (
        calendar.groupBy(
            "listing_id",
            "available",
            month.isin(*summer_months),
            month.isin(*winter_months),
            isnull("price"),
        )
        .agg(
            F.min("date").alias("date"),
            F.sum("price").alias("price"),
            count("*").alias(SUBTOTAL_COUNT_COLUMN),
        )
        .select("listing_id", "date", "available", "price", SUBTOTAL_COUNT_COLUMN)
    )


def compute_seasonal_occupancy(
    calendar: DataFrame,
    summer_months: Sequence[int] = SUMMER_MONTHS,
    winter_months: Sequence[int] = WINTER_MONTHS,
) -> DataFrame:
    """Compute summer and winter occupancy per listing; null for a season with no data."""
    rates = compute_listing_occupancy(calendar, summer_months, winter_months)
    return rates.select("listing_id", "summer_occupancy", "winter_occupancy")


def aggregate_by_listing_month(calendar: DataFrame) -> DataFrame:
    """Aggregate available and booked row counts, occupancy, and available-price sum and count per listing and month."""
    is_available = col("available")
    available_price = when(is_available, positive_or_null(col("price")))
    return (
        calendar.where(col("date").isNotNull() & is_available.isNotNull())
        .groupBy("listing_id", month_start(col("date")).alias("month_start"))
        .agg(
            count_if(is_available).alias("open_rows"),
            count_if(~is_available).alias("booked_rows"),
            occupancy_rate().alias("occupancy"),
            F.sum(available_price).alias("open_price_sum"),
            count(available_price).alias("open_price_count"),
        )
    )


def compute_monthly_availability(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute occupancy, its month-over-month change and the mean asking price per neighbourhood and month.

    ``occupancy`` weights all listings equally, regardless of their row counts.
    """
    monthly_stats = (
        join_neighbourhood(aggregate_by_listing_month(calendar), listings)
        .groupBy("neighbourhood", "month_start")
        .agg(
            count("*").alias("listing_count"),
            F.sum("open_rows").alias("open_rows"),
            F.sum("booked_rows").alias("booked_rows"),
            avg("occupancy").alias("occupancy"),
            try_divide(F.sum("open_price_sum"), F.sum("open_price_count")).alias(
                "avg_open_price"
            ),
        )
    )
    month_window = Window.partitionBy("neighbourhood").orderBy("month_start")
    is_consecutive_month = add_months(lag("month_start").over(month_window), 1) == col(
        "month_start"
    )
    change = when(
        is_consecutive_month, col("occupancy") - lag("occupancy").over(month_window)
    )
    return monthly_stats.withColumn("occupancy_change", flush_to_zero(change))


def compute_rolling_occupancy(
    listings: DataFrame, calendar: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute daily occupancy per neighbourhood, plus a trailing rate for each window size in ``window_days``."""
    daily_counts = (
        FLAG_BLOCKS.unpack(
            join_neighbourhood(build_night_bitmasks(calendar), listings), "known"
        )
        .groupBy("neighbourhood", "date")
        .agg(
            count("*").alias("nights"),
            count_if(is_bit_set("booked")).alias("booked_nights"),
        )
        .withColumn("day", unix_date("date"))
    )
    rates = {"occupancy": col("booked_nights") / col("nights")}
    for days in window_days:
        window = (
            Window.partitionBy("neighbourhood").orderBy("day").rangeBetween(1 - days, 0)
        )
        rates[f"occupancy_{days}d"] = F.sum("booked_nights").over(window) / F.sum(
            "nights"
        ).over(window)
    return daily_counts.withColumns(rates).drop("day")


def find_booked_runs(calendar: DataFrame) -> DataFrame:
    """Find each listing's runs of consecutive booked nights, with the gap since the previous run."""
    return _find_consecutive_runs(
        build_night_bitmasks(calendar.where(~col("available"))), col("booked")
    ).drop("between_bookings")


def find_unsellable_gaps(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate each listing's gaps between bookings that are shorter than its minimum stay.

    These gaps cannot be booked, so they cap occupancy. A gap counts only if every date in it is
    known to be available; gaps with a missing date or null availability are ignored. ``gap_value``
    values the gaps at the listed price.
    """
    nights = col("nights")
    return (
        _find_consecutive_runs(build_night_bitmasks(calendar), expr("known & ~booked"))
        .where("between_bookings")
        .join(listings, col("listing_id") == col("id"))
        .where(nights < col("minimum_nights"))
        .groupBy("id", "minimum_nights")
        .agg(
            count("*").alias("gaps"),
            F.sum(nights).alias("gap_nights"),
            F.sum(nights * col("price")).alias("gap_value"),
        )
    )


def _find_consecutive_runs(bitmasks: DataFrame, run_mask: Column) -> DataFrame:
    """Find each listing's runs of consecutive nights set in ``run_mask``, flagging those ``between_bookings``.

    This gaps-and-islands search unpacks only the first and last night of each run from the bitmasks.
    """
    block_window = Window.partitionBy("listing_id").orderBy("block")

    def adjacent_block_mask(mask: Column, block_offset: int) -> Column:
        return coalesce(
            F.max(mask).over(block_window.rangeBetween(block_offset, block_offset)),
            lit(0),
        )

    def lag_mask(mask: Column) -> Column:
        return shiftleft(mask, 1).bitwiseOR(
            shiftrightunsigned(adjacent_block_mask(mask, -1), 63)
        )

    def lead_mask(mask: Column) -> Column:
        return shiftrightunsigned(mask, 1).bitwiseOR(
            shiftleft(adjacent_block_mask(mask, 1), 63)
        )

    boundaries = bitmasks.withColumns(
        {
            "starts": run_mask.bitwiseAND(bitwise_not(lag_mask(run_mask))),
            "ends": run_mask.bitwiseAND(bitwise_not(lead_mask(run_mask))),
            "follows_booking": lag_mask(col("booked")),
            "precedes_booking": lead_mask(col("booked")),
        }
    ).withColumn("edges", col("starts").bitwiseOR(col("ends")))
    date_window = Window.partitionBy("listing_id").orderBy("date")

    def value_at_run_end(value: Column) -> Column:
        return when(is_bit_set("ends"), value).otherwise(lead(value).over(date_window))

    return (
        FLAG_BLOCKS.unpack(boundaries, "edges")
        .withColumns(
            {
                "last_night": value_at_run_end(col("date")),
                "previous_end": lag("date").over(date_window),
                "between_bookings": is_bit_set("follows_booking")
                & value_at_run_end(is_bit_set("precedes_booking")),
            }
        )
        .where(is_bit_set("starts"))
        .select(
            "listing_id",
            col("date").alias("first_night"),
            "last_night",
            (datediff("last_night", "date") + 1).alias("nights"),
            (datediff("date", "previous_end") - 1).alias("days_since_previous"),
            "between_bookings",
        )
    )
