-- Each brand's true sales on the last 14 days, and those of the same weekday just before them.
-- uses: daily_sales
WITH days AS (
    SELECT brand, last_known, unnest(range(14))::INT AS ahead
    FROM (SELECT DISTINCT brand, max(date_id) OVER () - 14 AS last_known FROM daily_sales QUALIFY date_id <= last_known)
)
SELECT
    days.brand,
    last_known + 1 + ahead AS date_id,
    coalesce(actual.gross, 0)::DOUBLE AS actual_inr,
    coalesce(naive.gross, 0)::DOUBLE AS naive_inr
FROM days
LEFT JOIN daily_sales actual ON actual.brand = days.brand AND actual.date_id = last_known + 1 + ahead
LEFT JOIN daily_sales naive ON naive.brand = days.brand AND naive.date_id = last_known - 6 + ahead % 7
