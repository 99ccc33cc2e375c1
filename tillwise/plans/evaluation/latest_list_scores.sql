-- The scores of each recommender's last list for each customer, where that list has entries.
-- uses: list_ranking_metrics
SELECT recommender, customer_id, precision_at_k, recall_at_k, lift
FROM served_lists JOIN list_ranking_metrics USING (list_id)
QUALIFY row_number() OVER (PARTITION BY recommender, customer_id ORDER BY served_at DESC, list_id DESC) = 1
    AND len(stock_codes) > 0
