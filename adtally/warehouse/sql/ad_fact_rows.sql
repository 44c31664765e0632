-- The ad fact without perf_id, whose values are arbitrary.
-- uses: ad_rows, dim_campaign
SELECT
    date_id, campaign_id,
    spend_inr::DOUBLE AS spend_inr, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
    purchases::DOUBLE AS purchases, conversion_value_inr::DOUBLE AS conversion_value_inr,
    ctr_pct, cpc_inr, cpm_inr, roas, roi_pct, metric_recalc_flag, is_unusual_spend, is_unusual_cpc
FROM ad_rows JOIN dim_campaign USING (brand, campaign_name, status, region)
