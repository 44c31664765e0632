-- Lifetime results per campaign.
-- uses: ad_rows
SELECT
    brand, campaign_name, status, region,
    min(date_id) AS first_seen_date,
    max(date_id) AS last_seen_date,
    sum(spend_inr)::DOUBLE AS total_spend_inr,
    sum(impressions)::DOUBLE AS total_impressions,
    sum(clicks)::DOUBLE AS total_clicks,
    sum(purchases)::DOUBLE AS total_purchases,
    sum(conversion_value_inr)::DOUBLE AS total_conversion_value_inr,
    round((100 * sum(clicks) / nullif(sum(impressions), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_ctr_pct,
    round((sum(spend_inr) / nullif(sum(clicks), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_cpc_inr,
    round((1000 * sum(spend_inr) / nullif(sum(impressions), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_cpm_inr,
    round((sum(conversion_value_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_roas,
    round((100 * sum(profit_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_roi_pct,
    sum(is_unusual_spend)::BIGINT AS days_unusual_spend,
    sum(is_unusual_cpc)::BIGINT AS days_unusual_cpc
FROM ad_rows
GROUP BY ALL
