-- The campaign days that the purchase model learns from or is tested on.
-- uses: ad_rows
SELECT
    date_id, brand, campaign_name, status, region,
    sum(clicks)::DOUBLE AS clicks,
    sum(purchases)::DOUBLE AS purchases,
    date_id > (SELECT max(date_id) - 28 FROM ad_rows) AS held_out
FROM ad_rows
WHERE metric_recalc_flag = 0
GROUP BY date_id, brand, campaign_name, status, region
