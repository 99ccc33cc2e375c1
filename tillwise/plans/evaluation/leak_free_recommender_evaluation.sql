-- uses: holdout_scores
SELECT * EXCLUDE (scope) FROM holdout_scores WHERE scope = 'train'
