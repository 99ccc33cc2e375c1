-- uses: valid_feed_lines, valid_lines
SELECT
    message_id, invoice_no, stock_code,
    regexp_replace(description, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS description,
    quantity, invoice_date, unit_price, customer_id, country, total_price,
    coalesce(total_price >= (SELECT quantile_cont(total_price, 0.999) FROM valid_lines), false) AS is_outlier
FROM valid_feed_lines
