-- uses: sales_ranking
SELECT * FROM sales_ranking WHERE country IS NOT NULL AND rec_rank <= 5
