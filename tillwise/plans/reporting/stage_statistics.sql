-- uses: customer_profile_cards
SELECT
    stage,
    count(customer_id) AS customers,
    avg(total_spend) AS mean_spend,
    median(total_spend) AS median_spend,
    avg(invoices) AS mean_invoices,
    median(invoices) AS median_invoices,
    avg(unique_products) AS mean_products,
    avg(repeat_buyer) AS repeat_rate
FROM (VALUES ('new'), ('early'), ('established')) AS stages (stage) LEFT JOIN customer_profile_cards USING (stage)
GROUP BY stage
