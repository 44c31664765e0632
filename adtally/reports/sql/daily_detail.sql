-- The wide analyst view.
-- uses: ads_with_sales
SELECT
    date_id, day_of_week, week, month, month_name, quarter, year,
    brand, campaign_name, status AS campaign_status, region,
    spend_inr::DOUBLE AS spend_inr, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
    purchases::DOUBLE AS purchases, conversion_value_inr::DOUBLE AS conversion_value_inr,
    ctr_pct, cpc_inr, cpm_inr, roas, roi_pct, metric_recalc_flag, is_unusual_spend, is_unusual_cpc,
    gross::DOUBLE AS store_sales_inr, returned::DOUBLE AS store_returns_inr, net::DOUBLE AS store_net_revenue_inr,
    ordered::DOUBLE AS store_orders, order_value AS store_avg_order_value_inr
FROM ads_with_sales
