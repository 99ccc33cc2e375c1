-- uses: customer_features, customer_segments
SELECT
    customer_id, total_spend, invoices, unique_products, recency_days, country, repeat_buyer, stage,
    CASE
        WHEN repeat_buyer = 0 THEN 'Popularity' WHEN stage = 'early' THEN 'Apriori' ELSE 'Collaborative Filtering'
    END AS method,
    CASE stage WHEN 'established' THEN 'High' WHEN 'early' THEN 'Medium' ELSE 'Low' END AS personalization
FROM customer_features JOIN customer_segments USING (customer_id, invoices)
