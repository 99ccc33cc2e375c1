-- uses: valid_lines
SELECT * FROM valid_lines WHERE total_price < (SELECT quantile_cont(total_price, 0.999) FROM valid_lines)
