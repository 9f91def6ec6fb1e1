"""Rank prices against comparable listings without joining each price to all of its comparables.

A price is compared with a *comparable group*: the listings in one neighbourhood, plus those anywhere
whose room type matches a *selector*. A group can cover most of the market and there are about as
many groups as neighbourhoods, so groups are never materialized. Each is the disjoint union of

* its *market-wide* part, all listings of the selector's room types, shared between groups, and
* its *local* part, the neighbourhood's listings of other room types.

Each part is reduced to a cumulative histogram of distinct prices. Counts below a price are summed
across the two histograms, and the median is found by merging their positions.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from staylens.distributed.joins import skew_join, materialize_lookup_table
from staylens.distributed.ordering import build_cumulative_histogram, value_counts
from staylens.distributed.quantiles import covers_position_sql, value_at_position
from staylens.distributed.tasks import register_pickle_by_value
from staylens.scratch import checkpoint, checkpoint_with_metrics

register_pickle_by_value(__name__)

_COMPARABLE_GROUP_KEYS = ["neighbourhood", "selector"]
_WEIGHT_COLUMNS = ["weight", "weight_before", "weight_total"]
_ROOM_TYPES_PER_BLOCK = 1000


class Market:
    """Listing counts per price, pre-aggregated by neighbourhood and room type, and by room type alone."""

    def __init__(self, listings: DataFrame):
        self._by_neighbourhood = checkpoint(
            value_counts(listings, ["neighbourhood", "room_type"], "price")
        )
        self._by_room_type, metrics = checkpoint_with_metrics(
            value_counts(self._by_neighbourhood, ["room_type"], "price", "weight"),
            room_types=approx_count_distinct("room_type"),
        )
        self._block_count = metrics["room_types"] // _ROOM_TYPES_PER_BLOCK + 1

    def each_room_type(self) -> DataFrame:
        """Return ``(selector, room_type)`` pairs that map every room type to itself."""
        return materialize_lookup_table(
            self._by_room_type.selectExpr("room_type AS selector", "room_type")
            .dropna()
            .distinct()
        )

    def room_types_matching(self, queries: DataFrame) -> DataFrame:
        """Return ``(selector, room_type)`` pairs where a query's selector regex matches within the room type.

        Patterns are case-insensitive and run on RE2 in time linear in the input, so none can stall a job.
        RE2 has no lookaround, backreferences or possessive quantifiers, and its word, digit and
        whitespace classes are ASCII-only. An invalid pattern matches nothing. Only distinct patterns
        are tested against distinct room types, in blocks of bounded size.
        """
        block_id = pmod(F.hash("room_type"), self._block_count).alias("block")
        blocks = self._by_room_type.groupBy(block_id).agg(
            collect_set("room_type").alias("room_types")
        )
        all_block_ids = explode(sequence(lit(0), lit(self._block_count - 1)))
        patterns = (
            queries.select("selector")
            .dropna()
            .distinct()
            .withColumn("block", all_block_ids)
        )
        return materialize_lookup_table(
            patterns.join(blocks, "block").mapInArrow(
                _match_room_types, "selector string, room_type string"
            )
        )

    def place(self, queries: DataFrame, selector_lookup: DataFrame) -> DataFrame:
        """Add ``comparable_count``, ``market_avg``, ``market_median`` and ``price_percentile``.

        ``queries`` has ``price``, ``neighbourhood`` and ``selector`` columns, any of which may be
        null, and ``selector_lookup`` maps each selector to its room types. If any comparables tie
        with the query price, the percentile uses their average rank.
        """
        local_hist = checkpoint(self._local_ladders(queries, selector_lookup))
        market_hist = materialize_lookup_table(
            self._wide_ladders(local_hist, selector_lookup)
        )
        merged_hist = _merge_price_distributions(local_hist, market_hist)
        twice_rank = expr("2 * weight_before + if(weight > 0, weight + 1, 0)")
        percentile = when(
            col("price").isNotNull(), try_divide(twice_rank * 50, col("weight_total"))
        )
        percentiles = merged_hist.select(
            *_COMPARABLE_GROUP_KEYS, "price", percentile.alias("price_percentile")
        )
        price_stats = skew_join(
            percentiles,
            _summarize_comparable_groups(merged_hist, market_hist),
            _COMPARABLE_GROUP_KEYS,
            nulls_match=True,
        )
        enriched = skew_join(
            queries, price_stats, [*_COMPARABLE_GROUP_KEYS, "price"], nulls_match=True
        )
        return enriched.select(
            *queries.columns,
            "comparable_count",
            "market_avg",
            "market_median",
            "price_percentile",
        )

    def _local_ladders(
        self, queries: DataFrame, selector_lookup: DataFrame
    ) -> DataFrame:
        """Build each group's local cumulative histogram. Query prices are added with weight 0 to rank them."""
        groups = queries.select(*_COMPARABLE_GROUP_KEYS).distinct()
        neighbourhood_counts = skew_join(
            self._by_neighbourhood, groups, ["neighbourhood"], "inner"
        )
        local_counts = skew_join(
            neighbourhood_counts,
            selector_lookup,
            ["selector", "room_type"],
            "left_anti",
        ).drop("room_type")
        query_prices = queries.selectExpr(
            *_COMPARABLE_GROUP_KEYS, "price", "0 AS weight"
        )
        return build_cumulative_histogram(
            local_counts.unionByName(query_prices),
            _COMPARABLE_GROUP_KEYS,
            "price",
            "weight",
        )

    def _wide_ladders(
        self, local_hist: DataFrame, selector_lookup: DataFrame
    ) -> DataFrame:
        """Build each selector's market-wide cumulative histogram, with its price total as ``wide_sum``.

        Local prices are added with weight 0. ``slice_size`` splits the positions into one slice per
        distinct listed price. That turns a position lookup into an equi-join, in which a slice holds
        two prices on average.
        """
        market_counts = skew_join(
            self._by_room_type, selector_lookup, ["room_type"], "inner"
        ).drop("room_type")
        prices = market_counts.unionByName(
            local_hist.selectExpr("selector", "price", "0 AS weight")
        )
        agg_exprs = [
            expr("sum(price * weight) AS amount"),
            expr("int(sum(weight) > 0) AS listed"),
        ]
        histogram = build_cumulative_histogram(
            prices,
            ["selector"],
            "price",
            "weight",
            agg_exprs,
            totalled=["amount", "listed"],
        )
        return histogram.selectExpr(
            "selector",
            "price",
            *_WEIGHT_COLUMNS,
            "amount_total AS wide_sum",
            "ceil(try_divide(weight_total, listed_total)) AS slice_size",
        )


def _match_room_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for selector, room_types in zip(
            batch["selector"], batch["room_types"], strict=True
        ):
            try:
                is_match = pc.match_substring_regex(
                    room_types.values, selector.as_py(), ignore_case=True
                )
            except pa.ArrowInvalid:
                continue
            matches = room_types.values.filter(is_match)
            yield pa.record_batch(
                {"selector": pa.repeat(selector, len(matches)), "room_type": matches}
            )


def _merge_price_distributions(
    local_hist: DataFrame, market_hist: DataFrame
) -> DataFrame:
    """Return each group's combined cumulative histogram at its local and query prices."""
    prefixed_market_hist = market_hist.withColumnsRenamed(
        {name: f"wide_{name}" for name in _WEIGHT_COLUMNS}
    )
    return skew_join(
        local_hist, prefixed_market_hist, ["selector", "price"], nulls_match=True
    ).selectExpr(
        *_COMPARABLE_GROUP_KEYS,
        "price",
        "wide_sum",
        "slice_size",
        "weight AS local_weight",
        *[f"{name} + wide_{name} AS {name}" for name in _WEIGHT_COLUMNS],
    )


def _summarize_comparable_groups(
    merged_hist: DataFrame, market_hist: DataFrame
) -> DataFrame:
    """Compute each comparable group's listing count, mean price and median price.

    A median position falls either on a row of the merged histogram or on a price found only in the
    market-wide one. Its position there is the merged position minus the local listings below it.
    """
    median_candidates = []
    for position in ("(weight_total - 1) div 2", "weight_total div 2"):
        market_position = expr(
            f"max({position}) - sum(if(weight_before < {position}, local_weight, 0))"
        )
        median_candidates.append(
            struct(
                value_at_position("price", position).alias("on_rung"),
                market_position.alias("position"),
            )
        )
    price_sum = expr(
        "coalesce(sum(price * local_weight), 0) + coalesce(max(wide_sum), 0)"
    )
    group_stats = merged_hist.groupBy(*_COMPARABLE_GROUP_KEYS).agg(
        F.max("weight_total").alias("comparable_count"),
        try_divide(price_sum, F.max("weight_total")).alias("market_avg"),
        F.max("slice_size").alias("slice_size"),
        array(*median_candidates).alias("middles"),
    )
    slices = market_hist.where(col("weight") > 0).selectExpr(
        "selector AS ladder",
        "explode(sequence(weight_before div slice_size, (weight_before + weight - 1) div slice_size)) AS slice",
        "price",
        *_WEIGHT_COLUMNS,
    )
    join_condition = expr(
        f"selector = ladder AND position div slice_size = slice AND {covers_position_sql('position')}"
    )
    return (
        group_stats.select("*", inline("middles"))
        .join(slices, join_condition, "left")
        .groupBy(*_COMPARABLE_GROUP_KEYS)
        .agg(
            F.max("comparable_count").alias("comparable_count"),
            F.max("market_avg").alias("market_avg"),
            avg(coalesce("on_rung", "price")).alias("market_median"),
        )
    )
