-- uses: classifier_comparison
SELECT model, 0 AS actual, tn AS predicted_0, fp AS predicted_1 FROM classifier_comparison
UNION ALL
SELECT model, 1, fn, tp FROM classifier_comparison
