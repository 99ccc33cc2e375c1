-- The ledger lines that are purchases, before the outlier cut.
SELECT
    invoice_no,
    stock_code,
    regexp_replace(description, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS description,
    quantity,
    invoice_date,
    unit_price,
    customer_id,
    country,
    quantity * unit_price AS total_price
FROM invoice_lines
WHERE customer_id IS NOT NULL
  AND invoice_date IS NOT NULL
  AND coalesce(invoice_no, '') NOT LIKE 'C%'
  AND quantity > 0
  AND unit_price > 0
  AND NOT isnan(unit_price)
