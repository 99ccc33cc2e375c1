-- Every rule that the mined sets allow, whatever its confidence.
-- uses: mined_itemsets
SELECT
    whole.scope,
    premise.items AS premise_codes,
    conclusion.items AS conclusion_codes,
    1000 * whole.baskets // whole.total AS support_permille,
    100 * whole.baskets // premise.baskets AS confidence_pct,
    array_to_string(premise.items, '|') AS antecedents,
    array_to_string(conclusion.items, '|') AS consequents,
    premise.baskets / whole.total AS antecedent_support,
    conclusion.baskets / whole.total AS consequent_support,
    whole.baskets / whole.total AS support,
    whole.baskets / premise.baskets AS confidence,
    confidence / consequent_support AS lift,
    support - antecedent_support * consequent_support AS leverage,
    (1 - consequent_support) / nullif(1 - confidence, 0) AS conviction
FROM (SELECT *, unnest(items) AS member FROM mined_itemsets) AS whole
JOIN mined_itemsets AS premise
    ON premise.scope = whole.scope AND premise.items[1] = member AND list_has_all(whole.items, premise.items)
JOIN mined_itemsets AS conclusion
    ON conclusion.scope = whole.scope
    AND conclusion.items = [code FOR code IN whole.items IF NOT list_contains(premise.items, code)]
