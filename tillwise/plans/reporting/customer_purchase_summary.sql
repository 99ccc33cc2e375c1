-- uses: clean_transactions
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, description)::INT AS item_rank,
    description,
    sum(quantity)::BIGINT AS quantity,
    sum(total_price) AS total_price
FROM clean_transactions
WHERE description <> ''
GROUP BY customer_id, description
QUALIFY item_rank <= 10
