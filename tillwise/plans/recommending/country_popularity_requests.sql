-- uses: distinct_requests, sales_ranking
WITH matched AS (
    SELECT request_id, n, CASE WHEN country IN (SELECT country FROM sales_ranking) THEN country END AS known_country
    FROM distinct_requests
)
SELECT
    request_id,
    CASE WHEN known_country IS NULL THEN 'global' ELSE 'country' END AS source,
    coalesce((
        SELECT string_agg(stock_code, '|' ORDER BY rec_rank)
        FROM sales_ranking
        WHERE country IS NOT DISTINCT FROM known_country AND rec_rank <= n
    ), '') AS recommendations
FROM matched
