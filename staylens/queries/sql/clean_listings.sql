SELECT
    own.* EXCLUDE (
        id, scrape_id, host_id, host_name, host_listings_count, host_total_listings_count,
        neighbourhood, latitude, longitude, room_type, accommodates, bathrooms, bedrooms, beds,
        square_feet, price, guests_included, minimum_nights, maximum_nights, availability_30,
        availability_60, availability_90, availability_365, number_of_reviews,
        review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
        review_scores_checkin, review_scores_communication, review_scores_location,
        review_scores_value, calculated_host_listings_count, reviews_per_month
    ),
    fill_numeric.*,
    fill_labels.* EXCLUDE (id),
    standardize_room_type.room_type
FROM priced_listings AS own
JOIN fill_numeric ON fill_numeric.id = own.id
JOIN fill_labels ON fill_labels.id = own.id
JOIN standardize_room_type ON standardize_room_type.id = own.id
