"""Estimate the effects of size, room type, reviews and availability on log price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from staylens.functions.measures import flush_to_zero
from staylens.models.fitting import demean_by_group, fit_ridge
from staylens.sources.tables import create_small_df

NUMERIC_TERMS = (
    "accommodates",
    "bedrooms",
    "bathrooms",
    "number_of_reviews",
    "availability_365",
)
ROOM_TYPE_TERMS = {
    "private_room": "Private room",
    "shared_room": "Shared room",
    "hotel_room": "Hotel room",
}


def price_regression(listings: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of ``ln(1 + price)`` and return one ``(term, coefficient)`` row per term.

    Each neighbourhood has an unpenalised fixed effect, so coefficients compare listings within a
    neighbourhood. Expects priced listings with the site's original room type labels.
    """
    terms = {name: col(name).cast("double") for name in NUMERIC_TERMS}
    terms |= {
        name: (col("room_type") == room_type).cast("double")
        for name, room_type in ROOM_TYPE_TERMS.items()
    }
    features_df = listings.withColumns({**terms, "log_price": log1p("price")}).fillna(
        0, list(terms)
    )
    demeaned = demean_by_group(
        features_df, "neighbourhood", [*terms, "log_price"], spread_by="id"
    )
    coefficients = fit_ridge(demeaned, list(terms), "log_price", penalty)
    coefficients_df = create_small_df(
        listings.sparkSession, coefficients.items(), "term string, coefficient double"
    )
    return coefficients_df.withColumn("coefficient", flush_to_zero(col("coefficient")))
