-- Grain values held by more than one row.
-- uses: ad_rows, sales_rows
SELECT
    feed, brand,
    sum(n)::BIGINT AS row_count,
    count(*) AS grain_keys,
    count(*) FILTER (n > 1) AS conflicting_keys,
    max(n) AS largest_group
FROM (
    SELECT 'ads' AS feed, brand, count(*) AS n FROM ad_rows GROUP BY date_id, brand, campaign_name, status, region
    UNION ALL
    SELECT 'store', brand, count(*) FROM sales_rows GROUP BY date_id, order_id, brand, sales_channel, region
)
GROUP BY ALL
