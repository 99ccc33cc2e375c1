-- uses: valid_feed_lines
SELECT
    invoice_no,
    string_agg(DISTINCT code, '|' ORDER BY code) AS products,
    count(DISTINCT code)::INT AS product_count,
    max(sent_at) AS last_sent_at
FROM (
    SELECT *, regexp_replace(stock_code, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS code
    FROM valid_feed_lines
)
WHERE invoice_no IS NOT NULL AND code <> ''
GROUP BY invoice_no
