-- Monthly results with every sale counted once.
-- uses: ad_rows, sales_rows
SELECT
    year(date_id)::INT AS year, month(date_id)::INT AS month, brand, region,
    count(DISTINCT campaign_name) AS active_campaigns,
    coalesce(sum(spend_inr), 0)::DOUBLE AS total_spend_inr,
    coalesce(sum(impressions), 0)::DOUBLE AS total_impressions,
    coalesce(sum(clicks), 0)::DOUBLE AS total_clicks,
    coalesce(sum(purchases), 0)::DOUBLE AS total_purchases,
    coalesce(sum(conversion_value_inr), 0)::DOUBLE AS total_conversion_value_inr,
    coalesce(sum(total_sales_inr), 0)::DOUBLE AS store_revenue_inr,
    coalesce(sum(returns_inr), 0)::DOUBLE AS store_returns_inr,
    coalesce(sum(net_revenue_inr), 0)::DOUBLE AS store_net_revenue_inr,
    coalesce(sum(total_orders), 0)::DOUBLE AS store_total_orders,
    round((100 * sum(clicks) / nullif(sum(impressions), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_ctr_pct,
    round((sum(spend_inr) / nullif(sum(clicks), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_cpc_inr,
    round((1000 * sum(spend_inr) / nullif(sum(impressions), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_cpm_inr,
    round((sum(conversion_value_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_roas,
    round((100 * sum(profit_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_roi_pct
FROM (FROM ad_rows UNION ALL BY NAME FROM sales_rows)
GROUP BY ALL
