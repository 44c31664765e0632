-- Monthly ad totals over all versions of each ad's day, and over the latest ones.
-- uses: ad_rows, merge_ad_restatements
WITH current_rows AS (
    SELECT * FROM merge_ad_restatements UNION ALL BY NAME SELECT * FROM ad_rows WHERE ad_id IS NULL
),
sides AS (
    SELECT
        side, year(date_id)::INT AS year, month(date_id)::INT AS month, brand, region, count(*) AS row_count,
        sum(COLUMNS(['spend_inr', 'impressions', 'clicks', 'purchases', 'conversion_value_inr'])::DECIMAL(28, 4))
    FROM (SELECT 'all' AS side, * FROM ad_rows UNION ALL BY NAME SELECT 'current' AS side, * FROM current_rows)
    GROUP BY ALL
),
rated AS (
    SELECT *, round((conversion_value_inr / nullif(spend_inr, 0))::DECIMAL(38, 10), 4)::DOUBLE AS roas FROM sides
)
SELECT
    year, month, brand, region,
    a.row_count AS reported_rows, a.row_count - coalesce(c.row_count, 0) AS superseded_rows,
    a.spend_inr::DOUBLE AS reported_spend_inr, a.impressions::DOUBLE AS reported_impressions,
    a.clicks::DOUBLE AS reported_clicks, a.purchases::DOUBLE AS reported_purchases,
    a.conversion_value_inr::DOUBLE AS reported_conversion_value_inr, a.roas AS reported_roas,
    coalesce(c.spend_inr, 0)::DOUBLE AS restated_spend_inr, coalesce(c.impressions, 0)::DOUBLE AS restated_impressions,
    coalesce(c.clicks, 0)::DOUBLE AS restated_clicks, coalesce(c.purchases, 0)::DOUBLE AS restated_purchases,
    coalesce(c.conversion_value_inr, 0)::DOUBLE AS restated_conversion_value_inr, c.roas AS restated_roas
FROM (FROM rated WHERE side = 'all') AS a
LEFT JOIN (FROM rated WHERE side = 'current') AS c USING (year, month, brand, region)
