-- Runs of days without a row per feed and brand.
-- uses: ad_rows, sales_rows
SELECT
    feed, brand,
    lag(date_id) OVER (PARTITION BY feed, brand ORDER BY date_id) + 1 AS gap_start,
    date_id - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS gap_days
FROM (SELECT 'ads' AS feed, brand, date_id FROM ad_rows UNION SELECT 'store', brand, date_id FROM sales_rows)
QUALIFY gap_days > 0
