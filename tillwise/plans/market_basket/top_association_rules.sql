-- uses: association_rules
SELECT
    row_number() OVER (
        ORDER BY round(confidence, 9) DESC, round(lift, 9) DESC, antecedents, consequents
    )::INT AS rule_rank,
    antecedents, consequents, support, confidence, lift
FROM association_rules
QUALIFY rule_rank <= 5
