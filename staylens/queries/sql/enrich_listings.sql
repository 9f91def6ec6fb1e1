SELECT
    features.id,
    features.neighbourhood,
    room_type,
    features.* EXCLUDE (id, neighbourhood),
    with_occupancy.* EXCLUDE (id, price),
    with_reviews.* EXCLUDE (id, price),
    benchmarks.* EXCLUDE (id, neighbourhood, price)
FROM price_features AS features
JOIN standardize_room_type USING (id)
JOIN with_occupancy USING (id)
JOIN with_reviews USING (id)
JOIN with_neighbourhood_benchmarks AS benchmarks USING (id)
