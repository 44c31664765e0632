-- Each brand's line through daily spend and sales, with one row for every day of the calendar.
-- uses: ad_rows, daily_sales, dim_date
WITH every_day AS (
    SELECT brand, unnest((SELECT list(date_id) FROM dim_date)) AS date_id
    FROM (SELECT brand FROM ad_rows INTERSECT SELECT brand FROM daily_sales)
),
observations AS (
    SELECT brand, coalesce(sum(spend_inr), 0)::DOUBLE AS x, coalesce(max(gross), 0)::DOUBLE AS y
    FROM every_day LEFT JOIN daily_sales USING (brand, date_id) LEFT JOIN ad_rows USING (brand, date_id)
    GROUP BY brand, date_id
)
SELECT
    brand,
    count(*)::INT AS observed_days,
    regr_intercept(y, x) AS organic_daily_inr,
    regr_slope(y, x) AS revenue_per_rupee,
    if(min(y) < max(y), pow(corr(y, x), 2), NULL) AS r_squared
FROM observations
GROUP BY brand
HAVING min(x) < max(x)
