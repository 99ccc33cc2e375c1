-- All product sets down to the lowest support that any job uses, grown one product at a time.
-- uses: basket_entries
WITH RECURSIVE totals AS (
    SELECT scope, count(DISTINCT invoice_no) AS total FROM basket_entries GROUP BY scope
), frequent AS (
    SELECT *, count(*) OVER (PARTITION BY scope, code) AS baskets
    FROM basket_entries JOIN totals USING (scope)
    QUALIFY 1000 * baskets >= 5 * total
), occurrences (scope, total, invoice_no, items, baskets) AS (
    SELECT scope, total, invoice_no, [code], baskets FROM frequent
    UNION ALL
    SELECT * FROM (
        SELECT
            scope, total, invoice_no, list_append(items, code),
            count(*) OVER (PARTITION BY scope, items, code) AS found
        FROM occurrences JOIN frequent USING (scope, total, invoice_no)
        WHERE code > items[-1]
    )
    WHERE 1000 * found >= 5 * total
)
SELECT DISTINCT scope, items, baskets, total FROM occurrences
