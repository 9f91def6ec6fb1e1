SELECT
    probe_id,
    CASE
        WHEN price_percentile <= 25 THEN 'Budget (Bottom 25%)'
        WHEN price_percentile <= 50 THEN 'Below Average'
        WHEN price_percentile <= 75 THEN 'Above Average'
        WHEN price_percentile > 75 THEN 'Premium (Top 25%)'
    END AS position,
    CASE
        WHEN price_percentile IS NULL THEN NULL
        WHEN price < market_median * 0.8::DOUBLE THEN printf(
            'Consider increasing price. You''re 20%%+ below median ($%.0f)', market_median
        )
        WHEN price > market_median * 1.5::DOUBLE THEN printf(
            'Price is premium. Ensure quality justifies $%.0f above median', price - market_median
        )
        ELSE 'Price is competitive within market range'
    END AS recommendation
FROM price_probes JOIN competitive_position USING (probe_id)
