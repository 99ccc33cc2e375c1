-- uses: customer_features
WITH kept AS (
    SELECT model, predicted, repeat_buyer
    FROM repeat_guesses JOIN customer_features USING (customer_id)
    WHERE model IS NOT NULL AND predicted IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY model, customer_id ORDER BY scored_at DESC, guess_id DESC) = 1
), scored AS (
    SELECT
        model,
        count(*) AS customers,
        count(*) FILTER (repeat_buyer = 0 AND predicted = 0) AS tn,
        count(*) FILTER (repeat_buyer = 0 AND predicted = 1) AS fp,
        count(*) FILTER (repeat_buyer = 1 AND predicted = 0) AS fn,
        count(*) FILTER (repeat_buyer = 1 AND predicted = 1) AS tp,
        (tn + tp) / customers AS accuracy,
        tp / greatest(tp + fp, 1) AS precision,
        tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM kept
    GROUP BY model
)
SELECT *, row_number() OVER (ORDER BY round(f1, 9) DESC, model) = 1 AS is_best FROM scored
