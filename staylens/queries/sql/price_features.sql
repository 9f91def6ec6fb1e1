SELECT id, neighbourhood, price, price_per_person, price_category, scores.price_zscore, log_price
FROM price_zscore AS scores
JOIN price_scalars USING (id, price)
JOIN price_tier USING (id, price)
