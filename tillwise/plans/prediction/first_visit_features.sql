-- uses: customer_features
SELECT
    customer_id,
    avg_line_value AS items,
    1::BIGINT AS unique_products,
    avg_line_value AS total_spend,
    avg_line_value,
    2 * recency_days AS recency_days,
    0::BIGINT AS tenure_days,
    country,
    1 AS repeat_buyer
FROM customer_features
WHERE invoices > 1
