-- uses: clean_transactions
WITH lasts AS (SELECT customer_id, max(invoice_date) AS last_purchase FROM clean_transactions GROUP BY customer_id)
SELECT *, CASE
    -- In whole numbers, as 0.7 * (n - 1) in doubles can fall just short of a position that it should hit.
    WHEN 10 * (rank() OVER (ORDER BY last_purchase) - 1) <= 7 * (count(*) OVER () - 1) THEN 'train'
    ELSE 'test'
END AS side
FROM lasts
