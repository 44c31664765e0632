-- The true counts that approx_distinct_counts estimates.
-- uses: ad_rows, sales_rows
SELECT
    month_start, region,
    count(DISTINCT campaign_name) AS campaigns,
    count(DISTINCT nullif(order_id, 'Unknown')) AS orders
FROM (FROM ad_rows UNION ALL BY NAME FROM sales_rows)
GROUP BY CUBE (month_start, region)
