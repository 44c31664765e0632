-- Monthly spend per brand beside the month before.
-- uses: ad_rows, dim_date
WITH months AS (
    SELECT brand, month_start, sum(spend_inr)::DOUBLE AS total_spend FROM ad_rows GROUP BY ALL
),
shifted AS (
    SELECT brand, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, total_spend AS previous_month_spend FROM months
)
SELECT *, coalesce(total_spend, 0) / nullif(previous_month_spend, 0) - 1 AS mom_spend_change
FROM months FULL JOIN shifted USING (brand, month_start)
WHERE month_start IN (SELECT date_trunc('month', date_id) FROM dim_date)
