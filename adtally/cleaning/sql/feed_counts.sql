-- Row counts and date span of each feed.
-- uses: distinct_ads, distinct_orders
SELECT
    'ads' AS feed, coalesce(sum(copies), 0)::BIGINT AS raw_rows, count(*) AS distinct_rows,
    count(date) AS clean_rows, min(date) AS first_date, max(date) AS last_date
FROM distinct_ads
UNION ALL
SELECT 'store', coalesce(sum(copies), 0)::BIGINT, count(*), count(date), min(date), max(date)
FROM distinct_orders
