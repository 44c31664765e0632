-- Spend, share and efficiency per country.
-- uses: ad_rows
SELECT
    region,
    sum(spend_inr)::DOUBLE AS total_spend,
    coalesce(sum(spend_inr) / nullif(sum(sum(spend_inr)) OVER (), 0), 0) AS spend_share,
    sum(purchases)::DOUBLE AS total_conversions,
    if(sum(clicks) = 0, 0, sum(spend_inr) / sum(clicks)) AS cpc,
    if(sum(impressions) = 0, 0, sum(clicks) / sum(impressions)) AS ctr,
    if(sum(spend_inr) = 0, 0, sum(conversion_value_inr) / sum(spend_inr)) AS roas
FROM ad_rows
GROUP BY region
