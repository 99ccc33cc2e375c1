-- uses: mined_rules, distinct_requests
WITH carts AS (
    SELECT request_id, n, [
        regexp_replace(code, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') FOR code IN cart IF code IS NOT NULL
    ] AS codes
    FROM distinct_requests
), offers AS (
    SELECT request_id, n, codes, unnest(conclusion_codes) AS stock_code, confidence
    FROM carts JOIN mined_rules ON list_has_all(codes, premise_codes)
    WHERE scope = 'all' AND support_permille >= 10 AND confidence_pct >= 50
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(max(confidence), 9) DESC, stock_code)::INT AS rec_rank,
    stock_code,
    product_name,
    max(confidence) AS confidence
FROM offers LEFT JOIN product_catalog USING (stock_code)
WHERE NOT list_contains(codes, stock_code)
GROUP BY request_id, n, stock_code, product_name
QUALIFY rec_rank <= n
