-- All measures per logged selection, by filtering the rows for each one.
-- uses: ad_rows, sales_rows, dim_date
WITH selections AS (
    SELECT
        selection_id, brand AS chosen_brand, region_name AS chosen_region,
        coalesce(date_from, (SELECT min(date_id) FROM dim_date)) AS since,
        coalesce(date_to, (SELECT max(date_id) FROM dim_date)) AS till
    FROM dashboard_selections
),
in_range AS (
    SELECT *, coalesce(region = chosen_region, true) AS in_region
    FROM selections JOIN (FROM ad_rows UNION ALL BY NAME FROM sales_rows)
        ON date_id BETWEEN since AND till AND coalesce(brand = chosen_brand, true)
),
chosen AS (
    SELECT
        selection_id,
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
    FROM in_range
    WHERE in_region
    GROUP BY ALL
),
all_regions AS (
    SELECT selection_id, sum(spend_inr) AS whole FROM in_range GROUP BY ALL
),
month_before AS (
    SELECT selection_id, sum(spend_inr)::DOUBLE AS previous_month_spend
    FROM selections JOIN ad_rows
        ON date_id >= since - INTERVAL 1 MONTH
        AND date_id <= if(till = last_day(till), last_day(till - INTERVAL 1 MONTH), till - INTERVAL 1 MONTH)
    WHERE since <= till AND coalesce(brand = chosen_brand, true) AND coalesce(region = chosen_region, true)
    GROUP BY ALL
)
SELECT
    selection_id,
    chosen.* EXCLUDE (selection_id),
    if(whole = 0, 0 * total_spend, total_spend / whole) AS spend_share,
    previous_month_spend,
    coalesce(total_spend, 0) / nullif(previous_month_spend, 0) - 1 AS mom_spend_change
FROM selections
LEFT JOIN chosen USING (selection_id)
LEFT JOIN all_regions USING (selection_id)
LEFT JOIN month_before USING (selection_id)
