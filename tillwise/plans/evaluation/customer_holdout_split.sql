-- uses: clean_transactions
SELECT
    customer_id,
    CASE
        WHEN row_number() OVER (ORDER BY md5('42:' || customer_id)) <= round(0.2 * count(*) OVER ()) THEN 'test'
        ELSE 'train'
    END AS side,
    count(*) AS line_count
FROM clean_transactions
GROUP BY customer_id
