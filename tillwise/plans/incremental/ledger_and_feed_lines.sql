-- uses: clean_transactions, valid_feed_lines
SELECT *, false AS is_fed FROM clean_transactions
UNION ALL BY NAME
SELECT *, true AS is_fed FROM valid_feed_lines
