-- Campaign results as the text of their CSV cells.
-- uses: campaign_performance
SELECT
    brand, campaign_name, status, region,
    first_seen_date::VARCHAR AS first_seen_date,
    round(total_spend_inr::DECIMAL(38, 6), 2)::VARCHAR AS total_spend_inr,
    round(agg_cpc_inr::DECIMAL(38, 6), 2)::VARCHAR AS agg_cpc_inr,
    round(agg_roas::DECIMAL(38, 6), 2)::VARCHAR AS agg_roas,
    days_unusual_spend::VARCHAR AS days_unusual_spend
FROM campaign_performance
