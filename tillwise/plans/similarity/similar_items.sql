-- uses: item_cosines
SELECT stock_code, rec_rank, recommended, similarity FROM item_cosines WHERE rec_rank <= 5
