-- The flagged ad rows with rounded figures.
-- uses: ad_rows
SELECT
    date_id, brand, campaign_name, region,
    round(spend_inr, 2)::DOUBLE AS spend_inr,
    round(cpc_inr::DECIMAL(38, 10), 2)::DOUBLE AS cpc_inr,
    round(roas::DECIMAL(38, 10), 3)::DOUBLE AS roas,
    is_unusual_spend, is_unusual_cpc
FROM ad_rows
WHERE is_unusual_spend + is_unusual_cpc > 0
