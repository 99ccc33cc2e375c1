-- uses: classifier_comparison
WITH classes AS (
    SELECT model, '1' AS label, precision, recall, f1, tp + fn AS support FROM classifier_comparison
    UNION ALL
    SELECT model, '0', tn / greatest(tn + fn, 1), tn / greatest(tn + fp, 1),
        2 * tn / greatest(2 * tn + fp + fn, 1), tn + fp
    FROM classifier_comparison
)
SELECT * FROM classes
UNION ALL
SELECT model, 'accuracy', NULL, NULL, accuracy, customers FROM classifier_comparison
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT
    model, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support), weighted_avg(f1, support),
    sum(support)::BIGINT
FROM classes
GROUP BY model
