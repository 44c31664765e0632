-- The figures that answer the seven standing questions.
-- uses: ad_rows, sales_rows, mom_spend_change
WITH january AS (
    FROM ad_rows WHERE month_start = DATE '2026-01-01' AND regexp_matches(campaign_name, '[Tt][Oo][Ff]')
),
profitable AS (
    SELECT campaign_name, sum(spend_inr) AS spend, sum(conversion_value_inr) AS value, sum(clicks) AS clicks
    FROM january GROUP BY ALL HAVING spend > 0 AND value > 2 * spend
),
largest AS (FROM profitable ORDER BY spend DESC, campaign_name LIMIT 1)
SELECT 1 AS turn, campaign_name AS member, round((value / spend)::DECIMAL(38, 10), 4)::DOUBLE AS metric_value
FROM profitable
UNION ALL
SELECT 2, campaign_name, spend::DOUBLE FROM largest
UNION ALL
SELECT 3, campaign_name, round((spend / nullif(clicks, 0))::DECIMAL(38, 10), 2)::DOUBLE FROM largest
UNION ALL
SELECT 4, region, round((sum(spend_inr) / nullif(sum(clicks), 0))::DECIMAL(38, 10), 2)::DOUBLE
FROM january SEMI JOIN largest USING (campaign_name) GROUP BY region
UNION ALL
SELECT 5, region, sum(total_sales_inr)::DOUBLE FROM sales_rows WHERE month_start = DATE '2026-03-01' GROUP BY region
UNION ALL
SELECT 6, strftime(date_id, '%W')::INT::VARCHAR AS week, sum(spend_inr)::DOUBLE
FROM ad_rows WHERE month_start = DATE '2026-03-01' GROUP BY week
UNION ALL
SELECT 7, strftime(month_start, '%Y-%m'), mom_spend_change FROM mom_spend_change WHERE brand = 'Quorvexa Living'
