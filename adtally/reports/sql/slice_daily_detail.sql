-- The ad rows under the three standing filters.
-- uses: ad_rows
SELECT
    slice_name, date_id, brand, campaign_name, status AS campaign_status, region,
    spend_inr::DOUBLE AS spend_inr, purchases::DOUBLE AS purchases,
    conversion_value_inr::DOUBLE AS conversion_value_inr, roas
FROM (
    SELECT 'brand_period' AS slice_name, * FROM ad_rows WHERE brand = 'Quorvexa Living' AND month_start = '2026-01-01'
    UNION ALL
    SELECT 'strong_india', * FROM ad_rows WHERE region = 'India' AND roas > 2
    UNION ALL
    SELECT 'tof_february', * FROM ad_rows WHERE campaign_name ILIKE '%tof%' AND month(date_id) = 2
)
