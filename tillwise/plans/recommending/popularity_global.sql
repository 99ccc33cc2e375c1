-- uses: sales_ranking
SELECT rec_rank, stock_code, quantity FROM sales_ranking WHERE country IS NULL AND rec_rank <= 5
