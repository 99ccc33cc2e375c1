-- Each request that wants any products, once, with its list length n.
SELECT DISTINCT *, coalesce(top_n, 5) AS n FROM rec_requests WHERE n >= 1
