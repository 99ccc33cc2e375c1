-- uses: customer_features, stratified_customer_split
WITH sided AS (
    SELECT * FROM customer_features JOIN stratified_customer_split USING (customer_id, repeat_buyer)
), indicators AS (
    SELECT DISTINCT country FROM sided WHERE country > (SELECT min(country) FROM sided)
), inputs AS (
    SELECT
        customer_id,
        side,
        unnest(['items', 'unique_products', 'total_spend', 'avg_line_value', 'recency_days', 'tenure_days']) AS input,
        unnest([items, unique_products, total_spend, avg_line_value, recency_days, tenure_days]) AS value
    FROM sided
    UNION ALL
    SELECT customer_id, side, 'Country_' || candidate, (country IS NOT DISTINCT FROM candidate)::INT
    FROM (SELECT *, unnest((SELECT list(country) FROM indicators)) AS candidate FROM sided)
), moments AS (
    SELECT input, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS deviation
    FROM inputs
    WHERE side = 'train'
    GROUP BY input
), scaled AS (
    SELECT *, (value - mean) / deviation AS z, input LIKE 'Country%' AND value = 1 AS is_own_country
    FROM inputs JOIN moments USING (input)
)
SELECT
    customer_id,
    side,
    max(z) FILTER (input = 'items') AS items_z,
    max(z) FILTER (input = 'unique_products') AS unique_products_z,
    max(z) FILTER (input = 'total_spend') AS total_spend_z,
    max(z) FILTER (input = 'avg_line_value') AS avg_line_value_z,
    max(z) FILTER (input = 'recency_days') AS recency_days_z,
    max(z) FILTER (input = 'tenure_days') AS tenure_days_z,
    max(input) FILTER (is_own_country) AS country_feature,
    max(z) FILTER (is_own_country) AS country_z
FROM scaled
GROUP BY customer_id, side
