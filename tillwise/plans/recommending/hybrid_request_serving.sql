-- uses: hybrid_lists
SELECT * EXCLUDE (products), coalesce(array_to_string(products, '|'), '') AS recommendations
FROM hybrid_lists
WHERE request_id IS NOT NULL
