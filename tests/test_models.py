"""Model tests against closed-form solutions, simulated effects and held-out listings. Review texts are synthetic."""

from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, expr, spark_partition_id, upper

from staylens import cli
from staylens.models import (
    demand,
    forecast,
    prediction,
    price_index,
    regression,
    segments,
    sentiment,
    topics,
)
from staylens.queries import guests, inputs, modelling
from tests.support import (
    assert_rows_equal,
    recorded_plans,
    measure_shuffle_bytes,
    collect_tuples,
)

CALENDAR_SCHEMA = "listing_id bigint, date date, available boolean, price double"
REVIEWS_SCHEMA = "listing_id bigint, id bigint, comments string"


def day(number: int) -> date:
    return date(2016, 1, 1) + timedelta(int(number))


def test_price_index_matches_least_squares_fit(table):
    rng = np.random.default_rng(6)
    available_nights = [
        (listing_id, listing_id % 5 + offset)
        for listing_id in range(30)
        for offset in range(3)
        if rng.random() < 0.8
    ]
    prices = rng.uniform(50, 300, len(available_nights))
    listing_ids, day_offsets = np.array(available_nights).T
    design_matrix = np.hstack([np.eye(7)[day_offsets][:, 1:], np.eye(30)[listing_ids]])
    date_effects = [0, *np.linalg.lstsq(design_matrix, np.log(prices))[0][:6]]
    expected = [
        (day(n), np.sum(day_offsets == n), 100 * np.exp(effect))
        for n, effect in enumerate(date_effects)
    ]

    rows = [
        (listing_id, day(n), True, price)
        for (listing_id, n), price in zip(available_nights, prices, strict=True)
    ]
    ignored_rows = [
        rows[0],
        (*rows[1][:3], 1),
        (1, day(-1), False, 9),
        (1, day(-1), True, 0),
        (1, None, True, 9),
    ]
    disconnected_rows = [(99, day(20), True, 10), (99, day(21), True, 20)]
    index_df = price_index.daily_price_index(
        table(CALENDAR_SCHEMA, rows + ignored_rows + disconnected_rows)
    )
    assert_rows_equal(index_df, [*expected, (day(20), 1, None), (day(21), 1, None)])


def test_price_index_query_count_is_independent_of_date_range(table):
    def count_queries(num_days: int) -> int:
        spans = [
            range(start, min(start + 40, num_days)) for start in range(0, num_days, 30)
        ]
        rows = [
            (listing_id, day(n), True, (listing_id + 1) * 1.001**n)
            for listing_id, span in enumerate(spans)
            for n in span
        ]
        with recorded_plans() as plans:
            index_df = price_index.daily_price_index(table(CALENDAR_SCHEMA, rows))
        assert_rows_equal(
            index_df.select("date", "price_index"),
            [(day(n), 100 * 1.001**n) for n in range(num_days)],
        )
        return len(plans)

    assert count_queries(3000) == count_queries(10)


def test_regression_matches_ridge_solution(spark, sample):
    columns = ("neighbourhood", "room_type", *regression.NUMERIC_TERMS)
    listings = inputs.load_priced_listings(spark, sample, *columns).toPandas()
    room_type_dummies = {
        name: listings.room_type == room_type
        for name, room_type in regression.ROOM_TYPE_TERMS.items()
    }
    features = (
        listings[list(regression.NUMERIC_TERMS)].fillna(0).assign(**room_type_dummies)
    )
    design_matrix = np.hstack(
        [features, pd.get_dummies(listings.neighbourhood)]
    ).astype(float)
    ridge_matrix = np.vstack([design_matrix, np.eye(8, design_matrix.shape[1])])
    coefficients = np.linalg.lstsq(
        ridge_matrix, np.concatenate([np.log1p(listings.price), np.zeros(8)])
    )[0]
    assert_rows_equal(
        modelling.price_regression(spark, sample),
        zip(features, coefficients[:8], strict=True),
    )


def test_price_model_beats_mean_baseline_without_label_leakage(spark, sample, store):
    predictions_pdf = modelling.price_prediction(spark, sample).toPandas()
    assert (
        predictions_pdf.id.is_unique
        and len(predictions_pdf) == inputs.listings(spark, sample).count()
    )
    assert (predictions_pdf.predicted_price > 0).all()
    train, test = (
        np.log1p(
            predictions_pdf[predictions_pdf.split == name][["price", "predicted_price"]]
        )
        for name in ("train", "test")
    )
    assert np.linalg.norm(test.price - test.predicted_price) < 0.75 * np.linalg.norm(
        test.price - train.price.mean()
    )

    listings = inputs.listings(spark, sample, *prediction.FEATURE_COLUMNS)
    prediction.price_prediction(
        listings.withColumn("price", expr("if(id % 5 = 0, 9999, price)")), store
    )
    cli.main(
        ["suggest-prices", "--reuse-model", "--input", sample, "--output", store.root]
    )
    expected = predictions_pdf[["id", "predicted_price"]].itertuples(index=False)
    assert_rows_equal(store.read_table("suggested_prices"), expected, tolerance=1e-7)
    assert (
        1
        < prediction.PriceModel.load(store)
        .predict(spark.range(1))
        .first()
        .predicted_price
        < 1000
    )


def test_saved_price_model_preserves_feature_encoding(table, store):
    listings = table(
        "id bigint, bedrooms bigint, price double",
        [(id_, id_, 10.0 * id_) for id_ in range(1, 60)],
    )
    encoding = prediction.FeatureEncoding(
        count_limits={"bedrooms": 50}, score_limits={}, trait_slots=8
    )
    prediction.price_prediction(listings, store, encoding)
    prices = dict(
        collect_tuples(
            prediction.PriceModel.load(store)
            .predict(listings)
            .select("id", "predicted_price")
        )
    )
    assert prices[20] < prices[40] < prices[50] == prices[59]


def test_forecast_beats_constant_baseline_without_lookahead(spark, sample):
    forecast_pdf = modelling.occupancy_forecast(spark, sample).toPandas()
    calendar = inputs.calendar(spark, sample)
    is_future = col("date") >= modelling.FIRST_FORECAST_MONTH
    baseline = (
        calendar.where(~is_future).selectExpr("avg(int(NOT available))").first()[0]
    )
    assert forecast_pdf.forecast_occupancy.between(0, 1).all()
    mae = (forecast_pdf.actual_occupancy - forecast_pdf.forecast_occupancy).abs().mean()
    assert mae < 0.8 * (forecast_pdf.actual_occupancy - baseline).abs().mean()

    flipped_future_df = calendar.withColumn("available", col("available") != is_future)
    rerun_df = forecast.occupancy_forecast(
        flipped_future_df, modelling.FIRST_FORECAST_MONTH
    )
    assert_rows_equal(
        rerun_df,
        forecast_pdf.assign(
            actual_occupancy=1 - forecast_pdf.actual_occupancy
        ).itertuples(index=False),
    )


def test_forecast_without_history(calendar):
    january = date(2024, 1, 1)
    assert_rows_equal(
        forecast.occupancy_forecast(calendar, january),
        [(1, january, 0.4, 0.5), (2, january, 0.2, 0.5)],
    )


def test_segments_are_compact_and_independent_of_row_order(spark, sample):
    listings = inputs.load_priced_listings(
        spark, sample, "accommodates", "availability_365", "number_of_reviews"
    )
    segments_pdf = segments.assign_market_segments(listings.repartition(3)).toPandas()
    features = segments_pdf[list(segments.SEGMENT_FEATURES)].fillna(0).clip(lower=0)
    features = features.assign(
        price=np.log1p(features.price),
        number_of_reviews=np.log1p(features.number_of_reviews),
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments_pdf.segment) >= 0.95
    assert (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.48 * (features**2).to_numpy().sum()
    )
    assert_rows_equal(
        modelling.market_segments(spark, sample),
        segments_pdf[["id", "price", "segment"]].itertuples(index=False),
    )


def test_sentiment_correlates_with_held_out_ratings_without_label_leakage(
    spark, sample
):
    predictions_pdf = guests.review_sentiment(spark, sample).toPandas()
    held_out_pdf = predictions_pdf[
        (predictions_pdf.split == "test") & (predictions_pdf.comment_count >= 5)
    ]
    assert predictions_pdf.predicted_rating.between(0, 100).all()
    assert (
        len(held_out_pdf) >= 30
        and held_out_pdf.rating.corr(held_out_pdf.predicted_rating) >= 0.4
    )

    listings = inputs.listings(spark, sample, "review_scores_rating").selectExpr(
        "id", "if(id % 5 = 0, 0, review_scores_rating) AS review_scores_rating"
    )
    uppercase_df = inputs.load_reviews(spark, sample).withColumn(
        "comments", upper("comments")
    )
    columns = ["id", "comment_count", "predicted_rating"]
    rerun_df = sentiment.predict_ratings_from_reviews(
        listings, uppercase_df.union(uppercase_df)
    ).select(*columns)
    assert_rows_equal(rerun_df, predictions_pdf[columns].itertuples(index=False))


def test_sentiment_counts_distinct_non_empty_comments_of_known_listings(table):
    listings = table(
        "id bigint, review_scores_rating bigint", [(1, 80), (2, None), (3, 90), (5, 70)]
    )
    comments = [
        (1, 1, "Fine"),
        (1, 1, "Fine"),
        (1, 2, "\n"),
        (2, 3, "!!!"),
        (3, 4, "  "),
        (3, 5, None),
        (5, 6, "new"),
    ]
    comments += [(99, 7, "Of an unknown listing")]
    expected = [
        (1, 2, "train", 80, 80),
        (2, 1, "unrated", None, 80),
        (5, 1, "test", 70, 80),
    ]
    assert_rows_equal(
        sentiment.predict_ratings_from_reviews(
            listings, table(REVIEWS_SCHEMA, comments)
        ),
        expected,
    )


def test_term_count_parallelism_scales_with_text_size(spark, monkeypatch):
    def count_tasks(num_reviews: int) -> int:
        reviews = spark.range(num_reviews).selectExpr(
            "id % 1 AS listing_id", "id", "repeat('fine ', 2000) || id AS comments"
        )
        return (
            sentiment._count_comments_per_term(reviews)
            .where("term IS NOT NULL")
            .count()
        )

    monkeypatch.setattr(
        sentiment, "opinion_terms", lambda text: array(spark_partition_id())
    )
    assert count_tasks(10_000) >= 2 * count_tasks(4000) > 8


def test_topic_model_recovers_simulated_topics(table):
    rng = np.random.default_rng(9)
    topic_terms = {
        1: ["beach", "waves", "sand", "surf"],
        2: ["museum", "opera", "metro", "café"],
    }

    def generate_review(listing_id: int) -> str:
        topic_ids = [listing_id, listing_id, listing_id, 3 - listing_id]
        return " ".join(
            f"The {' and '.join(rng.choice(topic_terms[topic_id], 3, replace=False))}."
            for topic_id in topic_ids
        )

    rows = [
        (review_id % 2 + 1, review_id, generate_review(review_id % 2 + 1))
        for review_id in range(60)
    ] + [(1, 60, None), (1, 61, "...")]
    listings = table("id bigint, neighbourhood string", [(1, "Coast"), (2, "City")])
    topic_rows = topics.extract_review_topics(
        listings, table(REVIEWS_SCHEMA, rows + rows[:5]), topics=2
    ).collect()
    weights = {
        (
            row.neighbourhood,
            set(row.top_terms.split(", ")[:4]) == set(topic_terms[1]),
        ): row.weight
        for row in topic_rows
    }
    expected = {
        ("Coast", True): 0.75,
        ("Coast", False): 0.25,
        ("City", True): 0.25,
        ("City", False): 0.75,
    }
    assert weights == pytest.approx(expected, abs=0.01)


def test_topic_model_finds_rare_topic_in_large_vocabulary(table):
    fillers = ["".join(letters) for letters in product("bcdfghjklmnpqrstvw", repeat=3)]
    texts = [(1, f"beach waves x{filler}") for filler in fillers[::2]]
    texts += [(2, f"opera metro x{filler}") for filler in fillers[1::2]]
    texts = texts * 3 + [
        (3, "Yurt, yaks."),
        (3, "Yaks, steppe."),
        (3, "Steppe, yurt."),
        (4, "It was."),
    ]
    listings = table(
        "id bigint, neighbourhood string",
        enumerate(["Coast", "City", "Plain", "Terse"], 1),
    )
    reviews = table(
        REVIEWS_SCHEMA,
        [
            (listing_id, review_id, text)
            for review_id, (listing_id, text) in enumerate(texts)
        ],
    )
    topics_pdf = topics.extract_review_topics(listings, reviews, topics=3).toPandas()
    assert len(fillers) > 5000 and topics_pdf.mentions.sum() == pytest.approx(
        9 * len(fillers) + 6
    )
    assert topics_pdf.groupby("neighbourhood").weight.sum().tolist() == pytest.approx(
        [1, 1, 1, 1]
    )
    assert topics_pdf.query(
        "neighbourhood == 'Plain' and weight > 0.99"
    ).top_terms.tolist() == ["steppe, yaks, yurt"]


def simulate_price_advice(table, booking_probability) -> pd.DataFrame:
    """Recommend prices for 40 listings priced by quality, with bookings sampled from ``booking_probability``."""
    rng = np.random.default_rng(3)
    base_prices = np.geomspace(50, 400, 40)
    listing_ids = rng.integers(40, size=60_000)
    lead_days = rng.integers(0, 90, 60_000)
    prices = base_prices[listing_ids] * np.exp(rng.uniform(-0.9, 0.9, len(listing_ids)))
    booked = rng.random(len(listing_ids)) < booking_probability(
        prices, base_prices[listing_ids], lead_days
    )
    offers = zip(
        range(len(listing_ids)),
        listing_ids,
        map(day, rng.integers(-365, 0, len(listing_ids))),
        lead_days,
        prices,
        booked,
        strict=True,
    )
    calendar_rows = [
        (listing_id, day(n), True, None) for listing_id in range(40) for n in (0, 60)
    ] + [(0, day(1), False, 80)]
    recommendations_pdf = demand.recommend_nightly_prices(
        table("id bigint, price double", enumerate(base_prices)),
        table(
            CALENDAR_SCHEMA,
            [*calendar_rows, (98, day(0), True, None), (99, day(0), True, 80)],
        ),
        table(
            f"{CALENDAR_SCHEMA}, scraped_at timestamp, update_id bigint",
            [(0, day(60), False, None, datetime(2016, 1, 1), 1)],
        ),
        table(
            "offer_id bigint, listing_id bigint, date date, lead_days bigint, price double, booked boolean",
            offers,
        ),
    ).toPandas()
    assert len(recommendations_pdf) == 81 and recommendations_pdf.query(
        "listing_id == 98"
    ).basis.tolist() == [demand.NO_PRICE]
    return recommendations_pdf.query("listing_id < 98")


def test_recommendation_finds_known_optimum_far_from_current_price(table):
    def booking_probability(price, base_price, lead_days):
        return 1 / (
            1
            + np.exp(
                3 * np.log(price / base_price)
                - 1.6
                - 0.3 * np.log(base_price / 50)
                - 0.2 * np.log1p(lead_days)
            )
        )

    recommendations_pdf = simulate_price_advice(table, booking_probability)
    base_prices = recommendations_pdf.current_price.to_numpy()
    lead_days = np.array(
        [(stay_date - day(0)).days for stay_date in recommendations_pdf.date]
    )
    candidates = np.linspace(0.5, 2.4, 400)[:, None] * base_prices
    optimal_prices = candidates[
        (candidates * booking_probability(candidates, base_prices, lead_days)).argmax(
            axis=0
        ),
        np.arange(len(base_prices)),
    ]
    assert (optimal_prices > 1.3 * base_prices).all() and np.abs(
        np.log(recommendations_pdf.recommended_price / optimal_prices)
    ).mean() < 0.05
    assert (recommendations_pdf.basis == demand.OPTIMUM).all() and (
        recommendations_pdf.expected_gain > 0
    ).all()
    assert (
        recommendations_pdf.held_out_deviance
        < 0.9 * recommendations_pdf.deviance_without_price
    ).all()


def test_price_is_unchanged_when_bookings_depend_only_on_quality(table):
    recommendations_pdf = simulate_price_advice(
        table, lambda price, base_price, lead_days: base_price / 500
    )
    assert (recommendations_pdf.basis == demand.NO_RESPONSE).all() and (
        recommendations_pdf.recommended_price == recommendations_pdf.current_price
    ).all()


def test_offers_are_not_reshuffled_on_each_training_iteration(
    spark, table, as_on_a_cluster
):
    persisted_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: simulate_price_advice(
            table,
            lambda price, base_price, lead_days: 1 / (1 + (price / base_price) ** 3),
        ),
    )
    assert 0 < shuffle_bytes < 100 * 60_000
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_rdd_ids
