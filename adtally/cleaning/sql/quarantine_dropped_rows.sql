-- Dropped rows and their amounts per feed, brand and reason.
-- uses: distinct_ads, distinct_orders
WITH feeds AS (
    SELECT 'ads' AS feed, brand, date, date_is_missing, copies, spend_inr AS amount FROM distinct_ads
    UNION ALL
    SELECT 'store', brand, date, date_is_missing, copies, total_sales_inr FROM distinct_orders
),
dropped AS (
    SELECT feed, brand, 'duplicate' AS reason, copies - 1 AS n, amount FROM feeds WHERE copies > 1
    UNION ALL
    SELECT feed, brand, if(date_is_missing, 'missing_date', 'invalid_date'), 1, amount FROM feeds WHERE date IS NULL
)
SELECT feed, brand, reason, sum(n)::BIGINT AS row_count, sum(n * coalesce(abs(amount), 0)::DOUBLE) AS amount_inr
FROM dropped
GROUP BY ALL
