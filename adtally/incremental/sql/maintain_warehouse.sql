-- The months that each quarter's load changes, by judging all rows received so far afresh.
-- uses: ad_rows, sales_rows
WITH facts AS (
    SELECT *, date_trunc('quarter', arrived_at)::DATE AS loaded FROM (FROM ad_rows UNION ALL BY NAME FROM sales_rows)
),
so_far AS (
    SELECT
        *,
        abs(spend_inr - avg(spend_inr) OVER batch) / nullif(stddev_pop(spend_inr) OVER batch, 0) AS spend_score,
        abs(cpc_inr - avg(cpc_inr) OVER batch) / nullif(stddev_pop(cpc_inr) OVER batch, 0) AS cpc_score
    FROM (SELECT DISTINCT loaded AS batch_start FROM facts) JOIN facts ON loaded <= batch_start
    WINDOW batch AS (PARTITION BY batch_start)
)
SELECT
    batch_start, month_start,
    count(spend_inr) FILTER (loaded = batch_start) AS added_ad_rows,
    count(net_revenue_inr) FILTER (loaded = batch_start) AS added_store_rows,
    count(DISTINCT (brand, campaign_name, status, region)) FILTER (status IS NOT NULL) AS campaigns,
    count(DISTINCT (brand, sales_channel)) FILTER (sales_channel IS NOT NULL) AS channels,
    count(*) FILTER (round(greatest(spend_score, cpc_score), 10) > 2) AS flagged_rows,
    coalesce(sum(spend_inr), 0)::DOUBLE AS spend_inr,
    coalesce(sum(net_revenue_inr), 0)::DOUBLE AS net_revenue_inr
FROM so_far
GROUP BY batch_start, month_start
HAVING max(loaded) = batch_start
