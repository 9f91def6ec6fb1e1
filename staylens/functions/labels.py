"""Report labels for price tiers, market positions and pricing recommendations."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, rint, when

# Placeholders for a missing dimension value, a missing result, and a rollup total.
UNKNOWN = "Unknown"
NOT_AVAILABLE = "N/A"
ALL = "All"

# Labels for the market's price quartiles, in ascending order.
PRICE_TIERS = ("Budget", "Mid-Range", "Premium", "Luxury")
POSITIONS = (
    "Budget (Bottom 25%)",
    "Below Average",
    "Above Average",
    "Premium (Top 25%)",
)

# Pricing recommendation thresholds (as multiples of the median price) and messages.
UNDERPRICED_THRESHOLD = 0.8
PREMIUM_THRESHOLD = 1.5
UNDERPRICED_ADVICE = "Consider increasing price. You're 20%%+ below median ($%.0f)"
PREMIUM_ADVICE = "Price is premium. Ensure quality justifies $%.0f above median"
COMPETITIVE_ADVICE = "Price is competitive within market range"
NO_COMPARABLES = "No comparable listings found"


def tier_label(price: Column, q1: Column, q2: Column, q3: Column) -> Column:
    """Bucket a price into a tier by market quartile. Upper bounds are inclusive."""
    return _quartile_label(price, (q1, q2, q3), PRICE_TIERS)


def position_label(percentile: Column) -> Column:
    """Return the quartile label for a percentile from 0 to 100."""
    return _quartile_label(percentile, (25, 50, 75), POSITIONS)


def price_recommendation(price: Column, median: Column) -> Column:
    """Return a recommendation for a price given the median of its comparables, or null if either is null."""
    return (
        when(price.isNull() | median.isNull(), None)
        .when(
            price < median * UNDERPRICED_THRESHOLD,
            format_string(UNDERPRICED_ADVICE, rint(median)),
        )
        .when(
            price > median * PREMIUM_THRESHOLD,
            format_string(PREMIUM_ADVICE, rint(price - median)),
        )
        .otherwise(COMPETITIVE_ADVICE)
    )


def _quartile_label(
    value: Column, upper_bounds: tuple, labels: tuple[str, ...]
) -> Column:
    case_expr = when(value.isNull(), None)
    for upper_bound, label in zip(upper_bounds, labels[:-1], strict=True):
        case_expr = case_expr.when(value <= upper_bound, label)
    return case_expr.otherwise(labels[-1])
