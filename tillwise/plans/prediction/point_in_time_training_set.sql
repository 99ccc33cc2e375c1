-- uses: clean_transactions
WITH dated AS (
    SELECT
        *,
        unnest(['train', 'test']) AS side,
        (SELECT max(invoice_date) FROM clean_transactions) - to_days(unnest([180, 90])) AS cutoff
    FROM clean_transactions
), main_country AS (
    SELECT side, customer_id, country
    FROM dated
    WHERE invoice_date <= cutoff AND country IS NOT NULL
    GROUP BY side, customer_id, country
    QUALIFY row_number() OVER (PARTITION BY side, customer_id ORDER BY count(*) DESC, country) = 1
), outcomes AS (
    SELECT side, customer_id, bool_or(invoice_date > cutoff AND invoice_date <= cutoff + INTERVAL 90 DAY) AS returned
    FROM dated
    GROUP BY side, customer_id
)
SELECT
    side,
    customer_id,
    count(DISTINCT invoice_no) AS invoices,
    sum(quantity)::BIGINT AS items,
    count(DISTINCT stock_code) AS unique_products,
    sum(total_price) AS total_spend,
    avg(total_price) AS avg_line_value,
    date_sub('day', max(invoice_date), any_value(cutoff)) AS recency_days,
    date_sub('day', min(invoice_date), max(invoice_date)) AS tenure_days,
    any_value(main_country.country) AS country,
    any_value(returned)::INT AS returned
FROM dated JOIN outcomes USING (side, customer_id) LEFT JOIN main_country USING (side, customer_id)
WHERE invoice_date <= cutoff
GROUP BY side, customer_id
