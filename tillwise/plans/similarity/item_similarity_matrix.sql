-- uses: item_cosines
SELECT stock_code AS item_a, recommended AS item_b, similarity FROM item_cosines WHERE stock_code < recommended
