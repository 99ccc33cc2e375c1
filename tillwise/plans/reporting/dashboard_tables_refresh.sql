-- uses: overview_kpis, stage_distribution, stage_statistics
-- uses: customer_profile_cards, customer_purchase_summary, revenue_scenarios
SELECT 'overview_kpis' AS output_name, count(*) AS row_count FROM overview_kpis
UNION ALL SELECT 'stage_distribution', count(*) FROM stage_distribution
UNION ALL SELECT 'stage_statistics', count(*) FROM stage_statistics
UNION ALL SELECT 'customer_profile_cards', count(*) FROM customer_profile_cards
UNION ALL SELECT 'customer_purchase_summary', count(*) FROM customer_purchase_summary
UNION ALL SELECT 'revenue_scenarios', count(*) FROM revenue_scenarios
