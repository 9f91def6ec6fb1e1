"""Predict a nightly price for any listing from its features and location.

Log price is modelled as a ridge regression on listing features, plus a premium for each area level.
Area columns are too high-cardinality to use as features, so premiums are lookup tables of shrunken
mean residuals, fitted sequentially from the coarsest level to the finest and joined at scoring time.
"""

import json
import logging
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    expm1,
    expr,
    lit,
    log1p,
    sqrt,
)

from staylens.distributed.joins import (
    salted_join,
    find_hot_keys,
    materialize_lookup_table,
    with_scalar_columns,
)
from staylens.functions.measures import clip, positive_or_null
from staylens.functions.text import amenity_list
from staylens.models.fitting import shrunken_mean, split_label
from staylens.operators.cleaning import drop_unpriced
from staylens.operators.columns import with_missing_as_null
from staylens.scratch import checkpoint, checkpoint_with_metrics
from staylens.sources.store import TableStore
from staylens.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Counts and scores are clipped to a plausible range. Only counts are log-transformed.
COUNT_LIMITS = {
    "accommodates": 32,
    "bedrooms": 16,
    "beds": 32,
    "bathrooms": 16,
    "guests_included": 32,
    "minimum_nights": 365,
    "number_of_reviews": 5000,
    "availability_365": 365,
}
SCORE_LIMITS = {"review_scores_rating": 100, "review_scores_location": 10}
CATEGORIES = ("room_type", "property_type")
AREAS = ("market", "neighbourhood", "neighbourhood_cleansed")
FEATURE_COLUMNS = (*COUNT_LIMITS, *SCORE_LIMITS, *CATEGORIES, *AREAS, "amenities")

# Fallback prediction when there are no priced listings to train on.
DEFAULT_PRICE = 100.0

_PRICE_RANGE = (0.01, 1e12)
_PRIOR_LISTINGS = {"market": 5, "neighbourhood": 2, "neighbourhood_cleansed": 20}
_MODEL_TABLE = "price_model"


@dataclass(frozen=True)
class FeatureEncoding:
    """Settings for encoding a listing as a feature vector.

    Counts and scores are clipped to their limits so that a data entry error cannot dominate the fit.
    Categories and amenities are hashed into ``trait_slots`` features. For a market with many
    hundreds of amenities, increase it (up to 4,000) to reduce hash collisions.
    """

    count_limits: dict[str, float] = field(default_factory=COUNT_LIMITS.copy)
    score_limits: dict[str, float] = field(default_factory=SCORE_LIMITS.copy)
    trait_slots: int = 256


@dataclass(frozen=True)
class PriceModel:
    """A fitted regression with a ``premium`` lookup table for each area level."""

    regression: LinearRegressionModel
    premiums: dict[str, DataFrame]
    encoding: FeatureEncoding

    @classmethod
    def fit(
        cls, listings: DataFrame, encoding: FeatureEncoding = FeatureEncoding()
    ) -> "PriceModel | None":
        """Fit on listings with a positive price, or return None if there are none."""
        features_df = _with_features(drop_unpriced(listings), encoding)
        examples, metrics = checkpoint_with_metrics(
            features_df.select("features", log1p("price").alias("label"), *AREAS),
            listings=count("*"),
        )
        if not metrics["listings"]:
            return None
        regression = LinearRegression(regParam=0.02, solver="normal").fit(examples)
        residuals = regression.transform(examples).selectExpr(
            "label", "label - prediction AS residual", *AREAS
        )
        premiums = {}
        for area in AREAS:
            premium = shrunken_mean("residual", _PRIOR_LISTINGS[area]).alias("premium")
            premiums[area] = materialize_lookup_table(
                residuals.groupBy(area).agg(premium)
            )
            residuals = salted_join(
                residuals,
                premiums[area],
                area,
                "label",
                hot=find_hot_keys(examples, area),
            )
            residuals = residuals.withColumn(
                "residual", expr("residual - coalesce(premium, 0)")
            ).drop("premium")
        return cls(regression, premiums, encoding)

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_price``. Missing features and unseen categories or areas are allowed."""
        features_df = _with_features(listings, self.encoding)
        scored = self.regression.transform(features_df).select(
            *dict.fromkeys([*listings.columns, *AREAS]), "prediction"
        )
        for area, premiums in self.premiums.items():
            adjusted = col("prediction") + coalesce("premium", lit(0.0))
            scored = salted_join(
                scored,
                premiums,
                area,
                listings.columns[0],
                hot=find_hot_keys(features_df, area),
            )
            scored = scored.withColumn("prediction", adjusted).drop("premium")
        price = clip(expm1("prediction"), *_PRICE_RANGE)
        return scored.select(*listings.columns, price.alias("predicted_price"))

    def save(self, store: TableStore) -> None:
        """Save the model, replacing the previous version only after all artifacts are written."""
        version = f"{_MODEL_TABLE}-{uuid.uuid4().hex}"
        self.regression.save(f"{store.root}/{version}/regression")
        premiums = [
            table.toDF("name", "premium").withColumn("area", lit(area))
            for area, table in self.premiums.items()
        ]
        store.write_table(
            version, reduce(DataFrame.unionByName, premiums), allow_empty=True
        )
        metadata = [(version, json.dumps(asdict(self.encoding)))]
        store.write_table(
            _MODEL_TABLE,
            create_small_df(store.spark, metadata, "version string, encoding string"),
        )

    @classmethod
    def load(cls, store: TableStore) -> "PriceModel":
        """Load the most recently saved model."""
        metadata = store.read_table(_MODEL_TABLE).first()
        if metadata is None:
            raise FileNotFoundError(f"No price model has been saved in {store.root}.")
        regression = LinearRegressionModel.load(
            f"{store.root}/{metadata.version}/regression"
        )
        premiums_df = store.read_table(metadata.version)
        premiums = {
            area: premiums_df.where(col("area") == area)
            .drop("area")
            .toDF(area, "premium")
            for area in AREAS
        }
        return cls(
            regression, premiums, FeatureEncoding(**json.loads(metadata.encoding))
        )


def price_prediction(
    listings: DataFrame,
    store: TableStore,
    encoding: FeatureEncoding = FeatureEncoding(),
) -> DataFrame:
    """Train on 80% of the priced listings, save the model, and score every listing.

    Logs the error on the 20% holdout set.
    """
    labelled = listings.withColumn("price", positive_or_null(col("price")))
    labelled = labelled.withColumn("split", split_label(col("price"), "unpriced"))
    model = PriceModel.fit(labelled.where(col("split") == "train"), encoding)
    if model is None:
        log.warning(
            "No priced listings to learn from; suggesting %.0f for all.", DEFAULT_PRICE
        )
        return labelled.select(
            "id", "split", "price", lit(DEFAULT_PRICE).alias("predicted_price")
        )
    model.save(store)
    predictions = checkpoint(
        model.predict(labelled).select("id", "split", "price", "predicted_price")
    )
    log.info(
        "Price model on held-out listings: %s",
        evaluate_predictions(predictions).asDict(),
    )
    return predictions


def evaluate_predictions(predictions: DataFrame) -> Row:
    """Return the ``test`` root mean squared log error (RMSLE) of the model and of a ``train`` mean baseline."""
    train_mean = predictions.where(col("split") == "train").agg(
        avg(log1p("price")).alias("train_mean")
    )
    return (
        with_scalar_columns(predictions.where(col("split") == "test"), train_mean)
        .agg(
            count("*").alias("test_listings"),
            sqrt(avg((log1p("price") - log1p("predicted_price")) ** 2)).alias("error"),
            sqrt(avg((log1p("price") - col("train_mean")) ** 2)).alias(
                "constant_error"
            ),
        )
        .first()
    )


def _with_features(listings: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    limits = encoding.count_limits | encoding.score_limits
    listings = with_missing_as_null(
        listings,
        **dict.fromkeys(limits, "double"),
        **dict.fromkeys((*CATEGORIES, *AREAS, "amenities"), "string"),
    )
    numeric_features = {
        f"_{name}": log1p(clip(col(name), 0, limit))
        for name, limit in encoding.count_limits.items()
    }
    numeric_features |= {
        f"_{name}": clip(col(name), 0, limit)
        for name, limit in encoding.score_limits.items()
    }
    token_exprs = [f"concat('{name}=', lower(trim({name})))" for name in CATEGORIES]
    token_exprs += [f"if({name} IS NULL, 'no {name}', NULL)" for name in limits]
    tokens = concat(
        array_compact(array(*map(expr, token_exprs))), amenity_list(col("amenities"))
    )
    hashed = HashingTF(
        inputCol="_traits", outputCol="_slots", numFeatures=encoding.trait_slots
    ).transform(listings.withColumns({**numeric_features, "_traits": tokens}))
    return VectorAssembler(
        inputCols=[*numeric_features, "_slots"], outputCol="features"
    ).transform(hashed)
