-- uses: mined_rules
SELECT antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift, leverage, conviction
FROM mined_rules
WHERE scope = 'all' AND support_permille >= 10 AND confidence_pct >= 50
