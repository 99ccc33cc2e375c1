-- Each product of each basket once, from all clean lines and from those of the training customers.
-- uses: clean_transactions, customer_holdout_split
SELECT DISTINCT
    unnest(CASE side WHEN 'train' THEN ['all', 'train'] ELSE ['all'] END) AS scope,
    invoice_no,
    regexp_replace(stock_code, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS code
FROM clean_transactions JOIN customer_holdout_split USING (customer_id)
WHERE invoice_no IS NOT NULL AND code <> ''
