-- True, reported, repeated and lost revenue per brand and month.
-- uses: ad_rows, daily_sales
WITH days AS (
    SELECT brand, date_id, gross, count(spend_inr)::INT AS n
    FROM daily_sales LEFT JOIN ad_rows USING (date_id, brand)
    GROUP BY ALL
)
SELECT
    brand,
    date_trunc('month', date_id)::DATE AS month_start,
    sum(gross)::DOUBLE AS true_revenue_inr,
    sum(n * gross)::DOUBLE AS reported_revenue_inr,
    coalesce(sum((n - 1) * gross) FILTER (n > 1), 0)::DOUBLE AS repeated_inr,
    coalesce(sum(gross) FILTER (n = 0), 0)::DOUBLE AS lost_inr
FROM days
GROUP BY ALL
