-- Monthly results with store totals attached per ad row.
-- uses: ads_with_sales
SELECT
    year, quarter, month, month_name, brand, region,
    sum(spend_inr)::DOUBLE AS total_spend_inr,
    sum(impressions)::DOUBLE AS total_impressions,
    sum(clicks)::DOUBLE AS total_clicks,
    sum(purchases)::DOUBLE AS total_ad_purchases,
    sum(conversion_value_inr)::DOUBLE AS total_conversion_value_inr,
    coalesce(sum(gross), 0)::DOUBLE AS total_store_revenue_inr,
    coalesce(sum(returned), 0)::DOUBLE AS total_returns_inr,
    coalesce(sum(net), 0)::DOUBLE AS total_net_revenue_inr,
    coalesce(sum(ordered), 0)::DOUBLE AS total_store_orders,
    round((100 * sum(clicks) / nullif(sum(impressions), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_ctr_pct,
    round((sum(spend_inr) / nullif(sum(clicks), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_cpc_inr,
    round((1000 * sum(spend_inr) / nullif(sum(impressions), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_cpm_inr,
    round((sum(conversion_value_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_roas,
    round((100 * sum(profit_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_roi_pct
FROM ads_with_sales
GROUP BY ALL
