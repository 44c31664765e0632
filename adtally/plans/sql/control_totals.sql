-- Fact rows and money per month and brand.
-- uses: ad_rows, sales_rows
SELECT
    month_start, brand,
    count(campaign_name) AS ad_rows,
    count(order_id) AS store_rows,
    count(*) FILTER (is_unusual_spend + is_unusual_cpc > 0) AS flagged_rows,
    coalesce(sum(spend_inr), 0)::DOUBLE AS spend_inr,
    coalesce(sum(conversion_value_inr), 0)::DOUBLE AS conversion_value_inr,
    coalesce(sum(net_revenue_inr), 0)::DOUBLE AS net_revenue_inr
FROM (FROM ad_rows UNION ALL BY NAME FROM sales_rows)
GROUP BY ALL
