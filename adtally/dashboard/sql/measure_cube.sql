-- The base measures for every subset of month, brand and region.
-- uses: ad_rows, sales_rows
SELECT
    month_start, brand, region,
    sum(spend_inr)::DOUBLE AS total_spend,
    sum(conversion_value_inr)::DOUBLE AS total_conversion_value,
    sum(purchases)::DOUBLE AS total_conversions,
    sum(impressions)::DOUBLE AS total_impressions,
    sum(clicks)::DOUBLE AS total_clicks,
    sum(total_sales_inr)::DOUBLE AS total_store_revenue,
    sum(net_revenue_inr)::DOUBLE AS net_store_revenue,
    sum(total_orders)::DOUBLE AS total_orders,
    if(sum(impressions) = 0, 0, sum(clicks) / sum(impressions)) AS ctr,
    if(sum(clicks) = 0, 0, sum(spend_inr) / sum(clicks)) AS cpc,
    if(sum(impressions) = 0, 0, 1000 * sum(spend_inr) / sum(impressions)) AS cpm,
    if(sum(spend_inr) = 0, 0, sum(conversion_value_inr) / sum(spend_inr)) AS roas,
    if(sum(spend_inr) = 0, 0, sum(profit_inr) / sum(spend_inr)) AS roi,
    if(sum(clicks) = 0, 0, sum(purchases) / sum(clicks)) AS conversion_rate
FROM (FROM ad_rows UNION ALL BY NAME FROM sales_rows)
GROUP BY CUBE (month_start, brand, region)
HAVING count(*) > 0
