-- uses: customer_features, latest_list_scores
SELECT
    recommender,
    count(customer_id) AS n_evaluated,
    count(customer_id) / (SELECT greatest(count(*), 1) FROM customer_features) AS coverage,
    coalesce(avg(precision_at_k), 0) AS precision_at_k,
    coalesce(avg(recall_at_k), 0) AS recall_at_k,
    coalesce(avg(lift), 0) AS lift,
    stddev_pop(precision_at_k) AS precision_at_k_std,
    stddev_pop(recall_at_k) AS recall_at_k_std,
    stddev_pop(lift) AS lift_std
FROM (SELECT DISTINCT recommender FROM served_lists WHERE recommender IS NOT NULL)
LEFT JOIN (SELECT * FROM latest_list_scores SEMI JOIN customer_features USING (customer_id)) USING (recommender)
GROUP BY recommender
