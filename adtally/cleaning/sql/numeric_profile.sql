-- Missing, unparseable and negative cells per number column.
-- uses: distinct_ads, distinct_orders
-- One undated row is added to each feed, so that an empty feed still lists its columns.
WITH ads AS (
    FROM distinct_ads UNION ALL BY NAME SELECT NULL AS date
),
store AS (
    FROM distinct_orders UNION ALL BY NAME SELECT NULL AS date
),
numbers(feed, column_name, date, number, is_missing) AS (
    SELECT 'ads', 'spend_inr', date, spend_inr, spend_inr_is_missing FROM ads
    UNION ALL
    SELECT 'ads', 'impressions', date, impressions, impressions_is_missing FROM ads
    UNION ALL
    SELECT 'ads', 'clicks', date, clicks, clicks_is_missing FROM ads
    UNION ALL
    SELECT 'ads', 'purchases', date, purchases, purchases_is_missing FROM ads
    UNION ALL
    SELECT 'ads', 'conversion_value_inr', date, conversion_value_inr, conversion_value_inr_is_missing FROM ads
    UNION ALL
    SELECT 'store', 'total_sales_inr', date, total_sales_inr, total_sales_inr_is_missing FROM store
    UNION ALL
    SELECT 'store', 'returns_inr', date, returns_inr, returns_inr_is_missing FROM store
    UNION ALL
    SELECT 'store', 'total_orders', date, total_orders, total_orders_is_missing FROM store
)
SELECT
    feed, column_name,
    count(date) FILTER (is_missing) AS missing_cells,
    count(date) FILTER (number IS NULL AND NOT is_missing) AS unparseable_cells,
    count(date) FILTER (number < 0) AS negative_cells
FROM numbers
GROUP BY ALL
