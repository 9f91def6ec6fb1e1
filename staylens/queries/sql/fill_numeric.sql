SELECT
    id,
    coalesce(COLUMNS('^(scrape_id|host_id|.*listings_count|accommodates|bedrooms|beds)$'), 0),
    coalesce(COLUMNS('^(square_feet|guests_included|.*_nights|availability_.*)$'), 0),
    coalesce(COLUMNS('^(number_of_reviews|review_scores_.*)$'), 0),
    coalesce(price, 0) AS price,
    if(NOT isnan(latitude), latitude, 0) AS latitude,
    if(NOT isnan(longitude), longitude, 0) AS longitude,
    if(NOT isnan(bathrooms), bathrooms, 0) AS bathrooms,
    if(NOT isnan(reviews_per_month), reviews_per_month, 0) AS reviews_per_month
FROM typed_listings
