-- uses: hybrid_lists
SELECT customer_id, is_repeat_predicted, stage, method, coalesce(array_to_string(products, '|'), '') AS recommendations
FROM hybrid_lists
WHERE request_id IS NULL
