-- Spend, conversions and return per campaign.
-- uses: ad_rows
SELECT
    campaign_name,
    sum(spend_inr)::DOUBLE AS total_spend,
    sum(purchases)::DOUBLE AS total_conversions,
    if(sum(spend_inr) = 0, 0, sum(profit_inr) / sum(spend_inr)) AS roi
FROM ad_rows
GROUP BY ALL
