-- uses: hybrid_routing
SELECT coalesce(stage, 'unknown') AS stage, method, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM hybrid_routing
GROUP BY stage, method
