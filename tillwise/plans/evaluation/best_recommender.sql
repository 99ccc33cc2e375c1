-- uses: recommender_evaluation
SELECT *
FROM (
    SELECT
        unnest(['precision_at_k', 'lift']) AS criterion,
        recommender,
        unnest([precision_at_k, lift]) AS score,
        coverage
    FROM recommender_evaluation
    WHERE k = 5
)
QUALIFY row_number() OVER (
    PARTITION BY criterion
    ORDER BY
        round_even(score, 4) DESC,
        list_position(
            ['Popularity-based', 'Market Basket (Apriori)', 'Collaborative Filtering (Item-based)'], recommender
        )
) = 1
