-- uses: valid_feed_lines
SELECT
    date_trunc('week', invoice_date)::DATE AS week_start,
    country,
    row_number() OVER (PARTITION BY week_start, country ORDER BY sum(quantity) DESC, stock_code)::INT AS rec_rank,
    stock_code,
    sum(quantity)::BIGINT AS quantity
FROM valid_feed_lines
WHERE country IS NOT NULL AND stock_code IS NOT NULL
GROUP BY week_start, country, stock_code
QUALIFY rec_rank <= 5
