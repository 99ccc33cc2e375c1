-- uses: classifier_comparison
SELECT
    model,
    unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
    unnest([accuracy, precision, recall, f1]) AS score
FROM classifier_comparison
