-- The clean ad table.
-- uses: ad_rows
SELECT
    brand, date_id AS date, campaign_name, status, region,
    spend_inr::DOUBLE AS spend_inr, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
    purchases::DOUBLE AS purchases, conversion_value_inr::DOUBLE AS conversion_value_inr,
    ctr_pct, cpc_inr, cpm_inr, roas, roi_pct, metric_recalc_flag, is_unusual_spend, is_unusual_cpc
FROM ad_rows
