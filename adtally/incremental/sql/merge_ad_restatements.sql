-- The latest version of each ad's day.
-- uses: ad_rows
SELECT
    ad_id, date_id, brand, campaign_name, status, region,
    spend_inr::DOUBLE AS spend_inr, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
    purchases::DOUBLE AS purchases, conversion_value_inr::DOUBLE AS conversion_value_inr,
    arrived_at,
    count(*) OVER (PARTITION BY ad_id, date_id) AS versions
FROM ad_rows
WHERE ad_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ad_id, date_id
    ORDER BY arrived_at DESC, purchases DESC, conversion_value_inr DESC, spend_inr DESC, impressions DESC, clicks DESC,
        brand, campaign_name, status, region
)
