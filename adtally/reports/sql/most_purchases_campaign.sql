-- Each month's campaign with the most purchases.
-- uses: ad_rows
SELECT month_start, campaign_name, sum(purchases)::DOUBLE AS total_purchases
FROM ad_rows
GROUP BY month_start, campaign_name
QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY total_purchases DESC, campaign_name) = 1
