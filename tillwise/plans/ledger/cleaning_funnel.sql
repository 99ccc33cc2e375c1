-- uses: valid_lines
WITH faults AS (
    SELECT CASE
        WHEN customer_id IS NULL THEN 1
        WHEN invoice_date IS NULL THEN 2
        WHEN invoice_no LIKE 'C%' THEN 3
        WHEN coalesce(quantity, 0) <= 0 THEN 4
        WHEN coalesce(unit_price, 0) <= 0 OR isnan(unit_price) THEN 5
        WHEN quantity * unit_price >= (SELECT quantile_cont(total_price, 0.999) FROM valid_lines) THEN 6
        ELSE 7
    END AS removed_at
    FROM invoice_lines
)
SELECT
    step,
    rule_name,
    (SELECT count(*) FROM faults WHERE removed_at = step) AS rows_removed,
    (SELECT count(*) FROM faults WHERE removed_at > step) AS rows_left
FROM (
    VALUES (0, 'raw'), (1, 'customer'), (2, 'date'), (3, 'cancellation'), (4, 'quantity'), (5, 'price'), (6, 'outlier')
) AS steps (step, rule_name)
