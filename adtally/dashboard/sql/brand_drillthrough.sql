-- The breakdown page per brand.
-- uses: ad_rows, sales_rows
SELECT
    brand, 'status' AS dataset, status AS member,
    sum(spend_inr)::DOUBLE AS total_spend,
    sum(conversion_value_inr)::DOUBLE AS total_conversion_value
FROM ad_rows
GROUP BY ALL
UNION ALL BY NAME
SELECT
    brand, 'brand' AS dataset, brand AS member,
    sum(spend_inr)::DOUBLE AS total_spend,
    sign(sum(spend_inr))::DOUBLE AS spend_share
FROM ad_rows
GROUP BY ALL
UNION ALL BY NAME
SELECT
    brand, 'region' AS dataset, region AS member,
    sum(spend_inr)::DOUBLE AS total_spend,
    coalesce(sum(spend_inr) / nullif(sum(sum(spend_inr)) OVER (PARTITION BY brand), 0), 0) AS spend_share,
    sum(purchases)::DOUBLE AS total_conversions,
    if(sum(clicks) = 0, 0, sum(spend_inr) / sum(clicks)) AS cpc,
    if(sum(impressions) = 0, 0, sum(clicks) / sum(impressions)) AS ctr,
    if(sum(spend_inr) = 0, 0, sum(conversion_value_inr) / sum(spend_inr)) AS roas
FROM ad_rows
GROUP BY brand, region
UNION ALL BY NAME
SELECT
    brand, 'channel' AS dataset, sales_channel AS member,
    sum(total_sales_inr)::DOUBLE AS total_store_revenue,
    sum(net_revenue_inr)::DOUBLE AS net_store_revenue
FROM sales_rows
GROUP BY ALL
