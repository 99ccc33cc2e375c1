-- uses: customer_profile_cards, customer_purchase_summary
SELECT
    asked.customer_id,
    card.customer_id IS NOT NULL AS found,
    card.* EXCLUDE (customer_id),
    coalesce(item_rank, 0) AS item_rank,
    description, quantity, total_price
FROM (SELECT DISTINCT customer_id FROM campaign_targets WHERE customer_id IS NOT NULL) AS asked
LEFT JOIN customer_profile_cards AS card ON card.customer_id = asked.customer_id
LEFT JOIN customer_purchase_summary AS bought ON bought.customer_id = asked.customer_id
