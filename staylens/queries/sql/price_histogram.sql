SELECT
    * EXCLUDE (measure),
    (SELECT avg(amount) FROM chart_values WHERE measure = 'price') AS mean_price,
    (SELECT median(amount) FROM chart_values WHERE measure = 'price') AS median_price
FROM histograms
WHERE measure = 'price'
