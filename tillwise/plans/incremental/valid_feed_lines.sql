-- Each message that is a purchase, once.
SELECT DISTINCT *, quantity * unit_price AS total_price
FROM invoice_feed
WHERE customer_id IS NOT NULL
  AND invoice_date IS NOT NULL
  AND coalesce(invoice_no, '') NOT LIKE 'C%'
  AND quantity > 0
  AND unit_price > 0
  AND NOT isnan(unit_price)
