"""Predict guest ratings from review text, including for unrated listings.

The model is a sentiment lexicon: a term's score (``tone``) is how far the ratings of listings whose
comments contain it deviate from the mean. The lexicon is a table built by aggregation and applied
with a join, so it scales to any vocabulary size. Term scores are summed per listing and mapped to
ratings by linear regression.
"""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    lit,
    octet_length,
    stddev_pop,
    trim,
    try_divide,
)

from staylens.distributed.joins import (
    skew_join,
    salted_join,
    materialize_lookup_table,
    with_scalar_columns,
)
from staylens.functions.measures import clip
from staylens.functions.text import opinion_terms
from staylens.models.fitting import split_label
from staylens.scratch import checkpoint

log = logging.getLogger(__name__)

MAX_RATING = 100.0
MIN_REVIEWS = 5

# Comment count at which a listing's text gets half of the maximum weight.
_PRIOR_COMMENTS = 8
# Weight of the prior that shrinks each term's sentiment score toward neutral.
_PRIOR_EVIDENCE = 2.0
# Term counting needs about ten times the text size in memory.
_TEXT_BYTES_PER_TASK = 4 * 2**20


def predict_ratings_from_reviews(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fit on the ``train`` listings and return a ``predicted_rating`` for every listing with comments.

    Logs the correlation with actual ratings on the held-out ``test`` listings.
    """
    term_counts = checkpoint(_count_comments_per_term(reviews))
    comment_counts = term_counts.where(col("term").isNull()).select(
        "id", col("comments").alias("comment_count")
    )
    rating = col("review_scores_rating")
    listing_ratings = materialize_lookup_table(
        listings.join(comment_counts, "id").select(
            "id",
            "comment_count",
            split_label(rating, "unrated").alias("split"),
            rating.alias("rating"),
        ),
        otherwise="shuffle_hash",
    )
    sentiment_scores = checkpoint(_with_sentiment_score(listing_ratings, term_counts))
    coefficients = sentiment_scores.where(col("split") == "train").selectExpr(
        "coalesce(regr_slope(rating, tone), 0) AS slope",
        f"coalesce(regr_intercept(rating, tone), avg(rating), {MAX_RATING / 2}) AS intercept",
    )
    predicted = clip(col("intercept") + col("slope") * col("tone"), 0, MAX_RATING)
    predictions = with_scalar_columns(sentiment_scores, coefficients).select(
        *listing_ratings.columns, predicted.alias("predicted_rating")
    )
    log.info(
        "Sentiment model on held-out listings: %s",
        compute_rating_correlation(predictions).asDict(),
    )
    return predictions


def compute_rating_correlation(predictions: DataFrame) -> Row:
    """Return Pearson's r of predicted and actual ratings for ``test`` listings with at least ``MIN_REVIEWS`` comments."""
    holdout = predictions.where(
        (col("split") == "test") & (col("comment_count") >= MIN_REVIEWS)
    )
    std_product = stddev_pop("rating") * stddev_pop("predicted_rating")
    correlation = try_divide(covar_pop("rating", "predicted_rating"), std_product)
    return holdout.agg(
        count("*").alias("test_listings"), correlation.alias("correlation")
    ).first()


def _count_comments_per_term(reviews: DataFrame) -> DataFrame:
    """Count the ``comments`` containing each ``term`` per listing ``id``. The null term holds the listing's total."""
    comments = _deduplicate_comments(reviews)
    terms = array_append(array_distinct(opinion_terms(col("comments"))), lit(None))
    return (
        comments.select(col("listing_id").alias("id"), explode(terms).alias("term"))
        .groupBy("id", "term")
        .agg(count("*").alias("comments"))
    )


def _deduplicate_comments(reviews: DataFrame) -> DataFrame:
    """Return distinct non-blank comments, repartitioned to limit the text size per partition."""
    non_blank = reviews.where(trim("comments") != "").select(
        "id", "listing_id", "comments"
    )
    text_bytes = non_blank.agg(F.sum(octet_length("comments"))).first()[0] or 0
    min_partitions = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return non_blank.repartition(
        max(min_partitions, text_bytes // _TEXT_BYTES_PER_TASK + 1), *non_blank.columns
    ).distinct()


def _with_sentiment_score(
    listing_ratings: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Add each listing's sentiment score (``tone``), the weighted sum of its term scores.

    A listing's weight for a term (``evidence``) stays below 1, so no listing can dominate the lexicon.
    """
    term_weight = col("comments") / (col("comment_count") + _PRIOR_COMMENTS)
    weighted_terms = skew_join(
        term_counts, listing_ratings, ["id"], "inner"
    ).withColumn("evidence", term_weight)
    lexicon = _build_lexicon(
        weighted_terms.where((col("split") == "train") & col("term").isNotNull())
    )
    sentiment_score = coalesce(F.sum(col("evidence") * col("tone")), lit(0.0))
    scored_terms = salted_join(
        weighted_terms, lexicon, "term", spread_by="id", few_facts=True
    )
    return scored_terms.groupBy(*listing_ratings.columns).agg(
        sentiment_score.alias("tone")
    )


def _build_lexicon(weighted_terms: DataFrame) -> DataFrame:
    term_totals = weighted_terms.groupBy("term").agg(
        F.sum("evidence").alias("support"),
        F.sum(col("evidence") * col("rating")).alias("rating_sum"),
    )
    global_mean = term_totals.agg(
        (F.sum("rating_sum") / F.sum("support")).alias("mean_rating")
    )
    term_score = (col("rating_sum") - col("support") * col("mean_rating")) / (
        col("support") + _PRIOR_EVIDENCE
    )
    return materialize_lookup_table(
        with_scalar_columns(term_totals, global_mean).select(
            "term", term_score.alias("tone")
        )
    )
