"""Forecast each listing's monthly occupancy from its history.

A forecast is the sum of the market level, annual seasonality and a listing effect (the listing's
shrunken mean residual). Seasonality is fitted within listings, so it is not biased by listing
churn, and it extrapolates to months that the history does not cover.
"""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from staylens.distributed.joins import with_scalar_columns
from staylens.functions.dates import annual_fourier_terms, month_start
from staylens.functions.measures import clip, occupancy_rate
from staylens.models.fitting import (
    demean_by_group,
    linear_predictor,
    fit_ridge,
    shrunken_mean,
)
from staylens.scratch import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

_PRIOR_MONTHS = 0.25
_DEFAULT_OCCUPANCY = 0.5


def occupancy_forecast(calendar: DataFrame, first_month: datetime.date) -> DataFrame:
    """Return actual and forecast occupancy per listing for each month from ``first_month`` on.

    Only earlier months are used for training. Logs the mean absolute error of the forecast and of a
    constant baseline that predicts the historical occupancy rate.
    """
    fourier_terms = annual_fourier_terms(col("month_start"))
    monthly_occupancy = checkpoint(
        calendar.where(col("date").isNotNull() & col("available").isNotNull())
        .groupBy("listing_id", month_start(col("date")).alias("month_start"))
        .agg(occupancy_rate().alias("actual_occupancy"), count("*").alias("rows"))
    ).withColumns(fourier_terms)
    history = monthly_occupancy.where(col("month_start") < first_month)

    demeaned = demean_by_group(
        history, "listing_id", [*fourier_terms, "actual_occupancy"]
    )
    seasonality = linear_predictor(
        fit_ridge(demeaned, list(fourier_terms), "actual_occupancy", penalty=1.0)
    )
    actual = col("actual_occupancy")
    market_stats = history.agg(
        coalesce(avg(actual - seasonality), lit(_DEFAULT_OCCUPANCY)).alias("level"),
        (F.sum(actual * col("rows")) / F.sum("rows")).alias("booked_share"),
    )
    listing_effects = (
        with_scalar_columns(history, market_stats)
        .withColumn("residual", actual - seasonality - col("level"))
        .groupBy("listing_id")
        .agg(shrunken_mean("residual", _PRIOR_MONTHS).alias("habit"))
    )
    predicted = col("level") + seasonality + coalesce("habit", lit(0.0))
    forecasts, metrics = checkpoint_with_metrics(
        with_scalar_columns(
            monthly_occupancy.where(col("month_start") >= first_month), market_stats
        )
        .join(listing_effects, "listing_id", "left")
        .withColumn("forecast_occupancy", clip(predicted, 0, 1))
        .select(
            "listing_id",
            "month_start",
            "actual_occupancy",
            "forecast_occupancy",
            "booked_share",
        ),
        error=avg(F.abs(actual - col("forecast_occupancy"))),
        constant_error=avg(F.abs(actual - col("booked_share"))),
    )
    log.info(
        "Mean absolute error of the occupancy forecast: %(error)s; of a constant: %(constant_error)s",
        metrics,
    )
    return forecasts.drop("booked_share")
