WITH published AS (
    SELECT 'price_map_points' AS table_name, count(*) AS row_count, sum(price) AS total
    FROM price_map_points
    UNION ALL
    SELECT 'reviews_price_points', count(*), sum(number_of_reviews) FROM reviews_price_points
    UNION ALL
    SELECT 'price_histogram', count(*), sum(listing_count) FROM price_histogram
    UNION ALL
    SELECT 'availability_histogram', count(*), sum(listing_count) FROM availability_histogram
    UNION ALL
    SELECT 'density_curve', count(*), sum(scaled_density) FROM density_curve
    UNION ALL
    SELECT 'room_type_share', count(*), sum(listing_count) FROM room_type_share
    UNION ALL
    SELECT 'price_box_stats', count(*), sum(outlier_count) FROM price_box_stats
    UNION ALL
    SELECT 'price_tier_counts', count(*), sum(listing_count) FROM price_tier_counts
    UNION ALL
    SELECT 'neighbourhood_price_bars', count(*), sum(avg_price) FROM neighbourhood_price_bars
)
SELECT table_name, row_count, coalesce(total, 0) AS control_total FROM published
