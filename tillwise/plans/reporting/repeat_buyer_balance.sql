-- uses: customer_features
SELECT repeat_buyer, count(*) AS customers FROM customer_features GROUP BY repeat_buyer
