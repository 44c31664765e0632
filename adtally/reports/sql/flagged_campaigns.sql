-- Campaigns with a flag in the latest month.
-- uses: ad_rows
SELECT
    campaign_name,
    count(*) AS flagged_rows,
    sum(is_unusual_spend)::BIGINT AS unusual_spend_rows,
    sum(is_unusual_cpc)::BIGINT AS unusual_cpc_rows,
    sum(spend_inr)::DOUBLE AS flagged_spend_inr
FROM ad_rows
WHERE month_start = (SELECT max(month_start) FROM ad_rows) AND is_unusual_spend + is_unusual_cpc > 0
GROUP BY ALL
