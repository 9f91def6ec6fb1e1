"""Model booking probability as a function of price, and find the price that maximises expected revenue.

An *offer* is a past night that was on sale at one price, labelled as booked or not. The log odds of a
booking are quadratic in the log of the price relative to the listing's usual price, plus terms for lead
time, seasonality and weekends, plus a per-listing effect (``appeal``). Listing effects and price terms
are fitted jointly, so listings that are both expensive and popular do not confound the price response.

Prices are changed only if the price terms improve predictions on the holdout set, and only within
the observed range of relative prices.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    exp,
    lit,
    log1p,
    percentile_approx,
    pmod,
    rint,
    when,
    xxhash64,
)

from staylens.distributed.joins import (
    join_prepartitioned,
    salted_join,
    repartition_with_salt,
    find_hot_keys,
    with_scalar_columns,
)
from staylens.functions.dates import annual_fourier_terms, is_weekend_night, utc_date
from staylens.functions.measures import clip, positive_or_null
from staylens.models.fitting import HOLDOUT_MODULUS, linear_predictor
from staylens.operators.sightings import (
    NIGHT_KEYS,
    RECENCY_COLUMNS,
    initial_night_observations,
    to_night_observations,
)
from staylens.scratch import stored_copy
from staylens.sources.keyed_table import latest_per_key

log = logging.getLogger(__name__)

# Values of the ``basis`` column, which gives the reason for a recommendation.
OPTIMUM = "optimum"
EDGE_OF_RANGE = "edge of the prices tried"
NO_RESPONSE = "no price response found"
NO_PRICE = "no price known"

_PRICE_TERMS = ("markup", "markup_squared")
_OTHER_TERMS = (
    "constant",
    "log_lead",
    "lead_unknown",
    "season_sin",
    "season_cos",
    "weekend",
)
_LISTING_EFFECT_PENALTY = 1.0
_TERM_PENALTY = 0.1
_MAX_STEPS = 12
_CONVERGENCE_TOLERANCE = 0.02
# Fraction of offers in each tail of the relative price distribution treated as data entry errors.
_OUTLIER_FRACTION = 0.005
_MIN_STANDARD_ERRORS = 2.0
_LOG_ODDS_GRID = np.linspace(-8, 8, 321)


@dataclass(frozen=True)
class BookingModel:
    """Logistic booking model with term coefficients (``effects``) and per-listing effects (``appeals``)."""

    effects: dict[str, float]
    appeals: DataFrame

    @classmethod
    def fit(
        cls, offers: DataFrame, terms: Sequence[str], hot_keys: DataFrame
    ) -> "BookingModel":
        """Fit a penalised logistic regression by Newton's method, with one pass over the offers per step.

        Each listing effect appears only in that listing's offers, so it can be eliminated from the
        per-listing aggregates. Only a small linear system for the coefficients is collected to the driver.
        Offers are pre-partitioned by listing, so each step shuffles only listing effects and aggregates.
        """
        upper_indices = np.triu_indices(len(terms))
        term_pairs = list(zip(*upper_indices, strict=True))
        agg_exprs = [
            f"sum(error) - {_LISTING_EFFECT_PENALTY}D * max(appeal) AS g",
            f"sum(weight) + {_LISTING_EFFECT_PENALTY}D AS h",
        ]
        agg_exprs += [f"sum(error * {term}) AS g{i}" for i, term in enumerate(terms)]
        agg_exprs += [f"sum(weight * {term}) AS h{i}" for i, term in enumerate(terms)]
        agg_exprs += [
            f"sum(weight * {terms[i]} * {terms[j]}) AS h{i}_{j}" for i, j in term_pairs
        ]
        reduced_exprs = [f"g{i} - h{i} * g / h" for i in range(len(terms))]
        reduced_exprs += [f"h{i}_{j} - h{i} * h{j} / h" for i, j in term_pairs]
        totals = F.expr(
            f"array({', '.join(f'coalesce(sum({expr}), 0)' for expr in reduced_exprs)})"
        )
        listing_columns = [
            "listing_id",
            "appeal",
            "g",
            "h",
            *[f"h{i}" for i in range(len(terms))],
        ]

        model = cls(
            dict.fromkeys(terms, 0.0),
            offers.selectExpr("listing_id", "0D AS appeal").limit(0),
        )
        for _ in range(_MAX_STEPS):
            residuals = model.with_chance(offers, hot_keys).selectExpr(
                "*", "int(booked) - chance AS error", "chance * (1 - chance) AS weight"
            )
            per_listing = residuals.groupBy("listing_id").agg(
                F.max("appeal").alias("appeal"), *map(F.expr, agg_exprs)
            )
            observation = Observation()
            listing_stats, _ = stored_copy(
                per_listing.observe(observation, totals.alias("totals")).select(
                    *listing_columns
                )
            )
            metrics = observation.get
            coefficients = np.array(list(model.effects.values()))
            hessian = np.zeros((len(terms), len(terms)))
            hessian[upper_indices] = hessian.T[upper_indices] = metrics["totals"][
                len(terms) :
            ]
            gradient = metrics["totals"][: len(terms)] - _TERM_PENALTY * coefficients
            step = np.linalg.solve(
                hessian + _TERM_PENALTY * np.eye(len(terms)), gradient
            )
            cross_term = linear_predictor(
                {f"h{i}": value for i, value in enumerate(step.tolist())}
            )
            listing_step = (col("g") - cross_term) / col("h")
            listing_effects = listing_stats.select(
                "listing_id", (col("appeal") + listing_step).alias("appeal")
            )
            model = cls(
                dict(zip(terms, (coefficients + step).tolist(), strict=True)),
                listing_effects,
            )
            if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                break
        return model

    def with_chance(self, offers: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Add the listing effect (``appeal``, 0 if unknown) and the booking probability (``chance``)."""
        joined = join_prepartitioned(
            offers, self.appeals, "listing_id", hot_keys
        ).fillna(0, ["appeal"])
        return joined.withColumn(
            "chance", _logistic(col("appeal") + linear_predictor(self.effects))
        )


def recommend_nightly_prices(
    listings: DataFrame, calendar: DataFrame, updates: DataFrame, offers: DataFrame
) -> DataFrame:
    """Recommend the revenue-maximising price for every available night, including those of unknown listings.

    ``basis`` explains ``recommended_price``: it is the ``optimum``, the ``edge of the prices tried``,
    or the current price (``no price response found`` or ``no price known``). ``expected_gain`` is
    null where the current price is outside the observed range. Every row also has the model's mean
    ``held_out_deviance`` on a 20% holdout set, and that of a baseline model without price terms.
    """
    offers, _ = stored_copy(
        offers.where(col("booked").isNotNull() & (col("price") > 0)).distinct()
    )
    hot_keys = find_hot_keys(offers, "listing_id")
    usual_prices, _ = stored_copy(
        offers.groupBy("listing_id").agg(exp(avg(F.log("price"))).alias("usual_price"))
    )
    with _persisted_examples(offers, usual_prices, hot_keys) as (
        examples,
        markup_range,
    ):
        price_model = BookingModel.fit(
            examples.where("NOT held_out"), _OTHER_TERMS + _PRICE_TERMS, hot_keys
        )
        baseline_model = BookingModel.fit(
            examples.where("NOT held_out"), _OTHER_TERMS, hot_keys
        )
        deviance, baseline_deviance, beats_baseline = _compare_models(
            examples.where("held_out"), price_model, baseline_model, hot_keys
        )
    has_price_response = beats_baseline and price_model.effects["markup"] < 0
    log.info(
        "Held-out deviance %s, and %s without price; effects: %s",
        deviance,
        baseline_deviance,
        price_model.effects,
    )

    model = price_model if has_price_response else baseline_model
    listed_prices = listings.select(
        col("id").alias("listing_id"),
        positive_or_null(col("price")).alias("listed_price"),
    )
    listing_attributes = usual_prices.join(model.appeals, "listing_id", "left").join(
        listed_prices, "listing_id", "full"
    )
    nights = (
        _get_open_nights(calendar, updates, listing_attributes)
        .withColumn(
            "current_price",
            coalesce(positive_or_null(col("price")), "listed_price", "usual_price"),
        )
        .withColumns(
            {
                "usual_price": coalesce("usual_price", "listed_price", "current_price"),
                **_build_non_price_terms(),
            }
        )
        .fillna(0, ["appeal"])
    )
    return _with_recommended_price(nights, model.effects, markup_range).withColumns(
        {
            "held_out_deviance": lit(deviance).cast("double"),
            "deviance_without_price": lit(baseline_deviance).cast("double"),
        }
    )


@contextmanager
def _persisted_examples(
    offers: DataFrame, usual_prices: DataFrame, hot_keys: DataFrame
) -> Iterator[tuple[DataFrame, list[float]]]:
    """Yield the offers with their model terms, and the observed markup range.

    The offers are partitioned by listing and persisted until the context exits.
    ``markup`` is ``log(price / usual_price)``, where ``usual_price`` is the listing's geometric mean price.
    """
    markup = F.log(col("price") / col("usual_price"))
    with_usual_price = salted_join(
        offers, usual_prices, "listing_id", spread_by="offer_id", hot=hot_keys
    )
    markup_range = with_usual_price.agg(
        percentile_approx(markup, [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION])
    ).first()[0] or [0.0, 0.0]
    offers = offers.withColumn(
        "held_out", pmod(xxhash64("offer_id"), HOLDOUT_MODULUS) == 0
    )
    examples = (
        join_prepartitioned(
            repartition_with_salt(offers, "listing_id", "offer_id", hot_keys),
            usual_prices,
            "listing_id",
            hot_keys,
        )
        .withColumn("markup", clip(markup, *markup_range))
        .drop("offer_id", "price", "usual_price")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        yield examples.withColumns(
            {
                "markup_squared": col("markup") * col("markup"),
                **_build_non_price_terms(),
            }
        ), markup_range
    finally:
        examples.unpersist()


def _build_non_price_terms() -> dict[str, Column]:
    lead_days = when(col("lead_days") >= 0, col("lead_days"))
    return {
        "constant": lit(1.0),
        "log_lead": coalesce(log1p(lead_days), lit(0.0)),
        "lead_unknown": lead_days.isNull().cast("double"),
        "weekend": is_weekend_night(col("date")).cast("double"),
        **annual_fourier_terms(col("date")),
    }


def _compare_models(
    holdout: DataFrame,
    model: BookingModel,
    baseline_model: BookingModel,
    hot_keys: DataFrame,
) -> tuple:
    """Return each model's mean deviance, and whether ``model`` is significantly better than the baseline."""
    deviance = -2 * F.log(
        when(col("booked"), col("chance")).otherwise(1 - col("chance"))
    )
    for name, candidate in (("own", model), ("rival", baseline_model)):
        holdout = (
            candidate.with_chance(holdout, hot_keys)
            .withColumn(name, deviance)
            .drop("appeal", "chance")
        )
    beats_baseline = f"avg(rival - own) > {_MIN_STANDARD_ERRORS} * stddev(rival - own) / sqrt(greatest(count(*), 1)) + 1e-9"
    return holdout.selectExpr("avg(own)", "avg(rival)", beats_baseline).first()


def _with_recommended_price(
    nights: DataFrame, coefficients: dict[str, float], markup_range: list[float]
) -> DataFrame:
    """Compute the recommended price and expected revenue for each night.

    The optimal markup depends only on the log odds at the usual price, so it comes from a lookup table.
    """
    linear_coef, quadratic_coef = (coefficients.get(term, 0.0) for term in _PRICE_TERMS)
    markups = np.linspace(*markup_range, 401)
    revenues = np.exp(
        markups
        - np.logaddexp(
            0,
            -(
                _LOG_ODDS_GRID[:, None]
                + linear_coef * markups
                + quadratic_coef * markups**2
            ),
        )
    )
    best_markups = F.expr(
        f"array({', '.join(f'{markup!r}D' for markup in markups[revenues.argmax(axis=1)].tolist())})"
    )
    grid_min = float(_LOG_ODDS_GRID[0])
    grid_step = float(_LOG_ODDS_GRID[1] - _LOG_ODDS_GRID[0])
    grid_index = clip(
        rint((col("log_odds") - grid_min) / grid_step), 0, len(_LOG_ODDS_GRID) - 1
    ).cast("int")

    def log_markup(price_column: str) -> Column:
        return F.log(col(price_column) / col("usual_price"))

    def booking_probability(price_column: str) -> Column:
        return _logistic(
            col("log_odds")
            + log_markup(price_column)
            * (linear_coef + quadratic_coef * log_markup(price_column))
        )

    def expected_revenue(price_column: str) -> Column:
        return col(price_column) * booking_probability(price_column)

    has_price_response = lit("markup" in coefficients)
    in_observed_range = log_markup("current_price").between(*markup_range)
    keep_current_price = ~has_price_response | (
        in_observed_range
        & (expected_revenue("current_price") >= expected_revenue("best_price"))
    )
    gain = expected_revenue("recommended_price") - expected_revenue("current_price")
    basis = (
        when(col("current_price").isNull(), NO_PRICE)
        .when(~has_price_response, NO_RESPONSE)
        .when(col("best_markup").isin(markup_range), EDGE_OF_RANGE)
        .otherwise(OPTIMUM)
    )
    return (
        nights.withColumn(
            "log_odds",
            col("appeal")
            + linear_predictor({term: coefficients[term] for term in _OTHER_TERMS}),
        )
        .withColumn("best_markup", best_markups[grid_index])
        .withColumn("best_price", col("usual_price") * exp("best_markup"))
        .withColumn(
            "recommended_price",
            when(keep_current_price, col("current_price")).otherwise(col("best_price")),
        )
        .select(
            *NIGHT_KEYS,
            "current_price",
            "recommended_price",
            booking_probability("recommended_price").alias("booking_probability"),
            expected_revenue("recommended_price").alias("expected_revenue"),
            when(in_observed_range | ~has_price_response, gain).alias("expected_gain"),
            basis.alias("basis"),
        )
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _get_open_nights(
    calendar: DataFrame, updates: DataFrame, listing_attributes: DataFrame
) -> DataFrame:
    """Return the nights available as of their latest observation, joined with ``listing_attributes``.

    ``lead_days`` is measured from that observation, falling back to the calendar's first date. The calendar is
    partitioned by listing while still packed and joined only on ``listing_id``, so its nightly rows are never shuffled.
    """

    def join_on_listing(nights: DataFrame, per_listing: DataFrame) -> DataFrame:
        return nights.join(per_listing.hint("shuffle_hash"), "listing_id", "left")

    latest_updates, _ = stored_copy(
        latest_per_key(to_night_observations(updates), NIGHT_KEYS, RECENCY_COLUMNS)
    )
    updated_dates = latest_updates.groupBy("listing_id").agg(
        collect_list("date").alias("seen_again")
    )
    initial_nights = join_on_listing(
        initial_night_observations(calendar, by_listing=True), updated_dates
    )
    unchanged_nights = initial_nights.where(
        "array_contains(seen_again, date) IS NOT TRUE"
    ).drop("seen_again")
    nights = join_on_listing(unchanged_nights, listing_attributes).unionByName(
        join_on_listing(latest_updates, listing_attributes)
    )
    nights = with_scalar_columns(
        nights, calendar.agg(F.min("date").alias("first_date"))
    )
    lead_days = datediff(
        "date", coalesce(utc_date(col("scraped_at")), "first_date")
    ).alias("lead_days")
    return nights.where("available").select(
        *listing_attributes.columns, "date", "price", lead_days
    )
