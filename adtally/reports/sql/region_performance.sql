-- Monthly ad results per brand and country.
-- uses: ad_rows
SELECT
    year(date_id)::INT AS year, month(date_id)::INT AS month, monthname(date_id) AS month_name, brand, region,
    sum(spend_inr)::DOUBLE AS total_spend_inr,
    sum(impressions)::DOUBLE AS total_impressions,
    sum(clicks)::DOUBLE AS total_clicks,
    sum(purchases)::DOUBLE AS total_purchases,
    sum(conversion_value_inr)::DOUBLE AS total_conversion_value_inr,
    round((sum(conversion_value_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_roas,
    round((100 * sum(profit_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_roi_pct
FROM ad_rows
GROUP BY ALL
