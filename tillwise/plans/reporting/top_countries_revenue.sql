-- uses: clean_transactions
SELECT
    row_number() OVER (ORDER BY round(sum(total_price), 4) DESC, country)::INT AS country_rank,
    country,
    sum(total_price) AS revenue
FROM clean_transactions
WHERE country IS NOT NULL
GROUP BY country
QUALIFY country_rank <= 10
