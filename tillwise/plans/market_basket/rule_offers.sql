-- All that the rules offer for each product, in order. A list of length n has the rows with both ranks up to n.
-- uses: mined_rules
WITH triggered AS (
    SELECT *, row_number() OVER (
        PARTITION BY scope, min_permille, stock_code
        ORDER BY round(confidence, 9) DESC, round(lift, 9) DESC, antecedents, consequents
    ) AS rule_rank
    FROM (
        SELECT *, unnest(premise_codes) AS stock_code
        FROM (SELECT *, unnest([10, 30]) AS min_permille FROM mined_rules)
    )
    WHERE support_permille >= min_permille AND confidence_pct >= 50
), first_offers AS (
    SELECT scope, min_permille, stock_code, recommended, rule_rank, confidence
    FROM (SELECT *, unnest(conclusion_codes) AS recommended FROM triggered)
    QUALIFY row_number() OVER (PARTITION BY scope, min_permille, stock_code, recommended ORDER BY rule_rank) = 1
)
SELECT
    *,
    row_number() OVER (PARTITION BY scope, min_permille, stock_code ORDER BY rule_rank, recommended)::INT AS rec_rank
FROM first_offers
