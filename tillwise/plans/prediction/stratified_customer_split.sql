-- uses: customer_features
WITH drawn AS (
    SELECT customer_id, repeat_buyer, CASE
        WHEN row_number() OVER (PARTITION BY repeat_buyer ORDER BY md5('42:' || customer_id))
            <= round(0.2 * count(*) OVER (PARTITION BY repeat_buyer)) THEN 'test'
        ELSE 'train'
    END AS side
    FROM customer_features
)
SELECT *, CASE
    WHEN side = 'train' THEN count(*) OVER (PARTITION BY side) / (2 * count(*) OVER (PARTITION BY side, repeat_buyer))
END AS class_weight
FROM drawn
