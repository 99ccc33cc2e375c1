-- uses: customer_features
SELECT
    customer_id,
    invoices,
    CASE
        WHEN invoices = 1 THEN 'new' WHEN invoices IN (2, 3) THEN 'early' WHEN invoices > 3 THEN 'established'
    END AS stage,
    CASE WHEN invoices = 1 THEN 1 WHEN invoices IN (2, 3) THEN 2 WHEN invoices > 3 THEN 3 END AS stage_order
FROM customer_features
