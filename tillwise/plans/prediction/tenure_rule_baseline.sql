-- uses: customer_features, stratified_customer_split
SELECT
    side,
    count(customer_id) AS customers,
    count(*) FILTER (repeat_buyer = 0 AND tenure_days = 0) AS tn,
    count(*) FILTER (repeat_buyer = 0 AND tenure_days > 0) AS fp,
    count(*) FILTER (repeat_buyer = 1 AND tenure_days = 0) AS fn,
    count(*) FILTER (repeat_buyer = 1 AND tenure_days > 0) AS tp,
    (tn + tp) / greatest(customers, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (VALUES ('train'), ('test')) AS sides (side)
LEFT JOIN stratified_customer_split USING (side)
LEFT JOIN customer_features USING (customer_id, repeat_buyer)
GROUP BY side
