-- uses: customer_features
WITH observations AS (
    SELECT
        unnest(['recency_days', 'invoices', 'total_spend']) AS feature,
        unnest([recency_days, invoices, total_spend]) AS value
    FROM customer_features
)
SELECT
    feature,
    count(value) AS customers,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM (VALUES ('recency_days'), ('invoices'), ('total_spend')) AS features (feature)
LEFT JOIN observations USING (feature)
GROUP BY feature
