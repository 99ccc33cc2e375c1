-- uses: clean_transactions
WITH scenarios AS (
    SELECT
        unnest(['baseline', 'with_system', 'with_hybrid']) AS scenario,
        unnest([0, 0.10, 0.5 * (0.416 - 0.214) / 0.214])::DOUBLE AS uplift_rate,
        count(DISTINCT customer_id) AS customers,
        coalesce(sum(total_price), 0) AS base
    FROM clean_transactions
)
SELECT
    scenario,
    customers,
    base / nullif(customers, 0) AS avg_spend,
    uplift_rate,
    base * uplift_rate AS additional_revenue,
    base * (1 + uplift_rate) AS total_revenue
FROM scenarios
