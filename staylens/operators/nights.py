"""Deduplicate calendar rows by packing them into blocks of consecutive dates.

The calendar contains duplicate nights and is by far the largest table. Grouping it by listing and
date would shuffle nearly every row. Grouping it by listing and block, with one bit or array element
per date, removes the same duplicates while shuffling only one row per block.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)


@dataclass(frozen=True)
class DateBlocks:
    """Blocks of ``size`` consecutive dates (at most 64), encoded as ``bigint`` bitmasks with one bit per date."""

    size: int

    def block(self) -> Column:
        """Return the index of the block containing the row's ``date``."""
        return floor(unix_date("date") / self.size).cast("int").alias("block")

    def offset(self) -> Column:
        """Return the offset of the row's ``date`` within its block."""
        return pmod(unix_date("date"), self.size)

    def dates_where(self, condition: Column) -> Column:
        """Aggregate a block into a bitmask of the dates where any row matches ``condition``."""
        bit = call_function("shiftleft", lit(1).cast("bigint"), self.offset())
        return coalesce(bit_or(when(condition, bit)), lit(0))

    def unpack(self, blocks: DataFrame, mask_col: str) -> DataFrame:
        """Explode blocks into one row per bit set in ``mask_col``, adding ``date`` and ``offset``."""
        return (
            blocks.withColumn("offset", explode(sequence(lit(0), lit(self.size - 1))))
            .where(is_bit_set(mask_col))
            .withColumn(
                "date", date_from_unix_date(col("block") * self.size + col("offset"))
            )
        )


FLAG_BLOCKS = DateBlocks(64)
# Prices need one column per date, so smaller blocks keep rows narrow when map-side aggregation combines few rows.
PRICE_BLOCKS = DateBlocks(16)


def is_bit_set(mask_col: str) -> Column:
    """Return whether the bit at an unpacked row's ``offset`` is set in ``mask_col``."""
    return getbit(mask_col, "offset") == 1


def build_night_bitmasks(calendar: DataFrame) -> DataFrame:
    """Build the ``known`` (non-null availability) and ``booked`` bitmasks per listing and flag block.

    A night is booked if any of its rows is marked unavailable.
    """
    return (
        calendar.where(col("date").isNotNull() & col("available").isNotNull())
        .groupBy("listing_id", FLAG_BLOCKS.block())
        .agg(
            FLAG_BLOCKS.dates_where(lit(True)).alias("known"),
            FLAG_BLOCKS.dates_where(~col("available")).alias("booked"),
        )
    )


def deduplicate_nights(calendar: DataFrame, *, by_listing: bool = False) -> DataFrame:
    """Deduplicate the calendar by listing and date, dropping rows with a null date.

    Each night keeps its maximum price and is booked if any of its rows is marked unavailable.
    ``by_listing`` repartitions by listing before unpacking the blocks, so that a downstream
    window or aggregation by listing does not shuffle the unpacked rows.
    """
    max_price_exprs = [
        expr(f"max(if(offset = {offset}, price, NULL))")
        for offset in range(PRICE_BLOCKS.size)
    ]
    blocks = (
        calendar.where(col("date").isNotNull())
        .withColumn("offset", PRICE_BLOCKS.offset())
        .groupBy("listing_id", PRICE_BLOCKS.block())
        .agg(
            PRICE_BLOCKS.dates_where(lit(True)).alias("seen"),
            PRICE_BLOCKS.dates_where(col("available")).alias("open"),
            PRICE_BLOCKS.dates_where(~col("available")).alias("booked"),
            array(*max_price_exprs).alias("prices"),
        )
    )
    return PRICE_BLOCKS.unpack(
        blocks.repartition("listing_id") if by_listing else blocks, "seen"
    ).select(
        "listing_id",
        "date",
        when(is_bit_set("booked"), False)
        .when(is_bit_set("open"), True)
        .alias("available"),
        get("prices", "offset").alias("price"),
    )
