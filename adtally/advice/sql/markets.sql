-- The brands and regions with spend, their returns and their budget weights.
-- uses: ad_rows
SELECT
    brand, region,
    sum(spend_inr) AS spend,
    sum(conversion_value_inr) AS earned,
    round((sum(conversion_value_inr) / sum(spend_inr))::DECIMAL(38, 10), 3)::DOUBLE AS historical_roas,
    round((100 * sum(profit_inr) / sum(spend_inr))::DECIMAL(38, 10), 1)::DOUBLE AS historical_roi_pct,
    if(historical_roi_pct >= 0, 1000 * historical_roas, 0)::HUGEINT AS weight
FROM ad_rows
GROUP BY brand, region
HAVING sum(spend_inr) > 0
