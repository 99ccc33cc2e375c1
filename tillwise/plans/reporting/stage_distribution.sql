-- uses: customer_segments
SELECT
    stage,
    count(customer_id) AS customers,
    100 * count(customer_id) / (SELECT nullif(count(*), 0) FROM customer_segments) AS pct
FROM (VALUES ('new'), ('early'), ('established')) AS stages (stage) LEFT JOIN customer_segments USING (stage)
GROUP BY stage
