-- uses: rule_offers
SELECT stock_code, rec_rank, recommended, confidence
FROM rule_offers
WHERE scope = 'all' AND min_permille = 10 AND rule_rank <= 5 AND rec_rank <= 5
