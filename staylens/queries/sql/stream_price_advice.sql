SELECT probe_id, comparable_count, market_median, price_percentile, position, recommendation
FROM competitive_position JOIN price_advice USING (probe_id)
