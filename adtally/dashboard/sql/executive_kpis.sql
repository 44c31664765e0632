-- The five headline cards.
-- uses: ad_rows, sales_rows, dim_date
WITH cutoff AS (
    SELECT if(till = last_day(till), last_day(till - INTERVAL 1 MONTH), till - INTERVAL 1 MONTH)
    FROM (SELECT max(date_id) AS till FROM dim_date)
)
SELECT
    sum(spend_inr)::DOUBLE AS total_spend,
    sum(total_sales_inr)::DOUBLE AS total_store_revenue,
    if(sum(spend_inr) = 0, 0, sum(profit_inr) / sum(spend_inr)) AS roi,
    if(sum(spend_inr) = 0, 0, sum(conversion_value_inr) / sum(spend_inr)) AS roas,
    sum(spend_inr) / nullif(sum(spend_inr) FILTER (date_id <= (FROM cutoff)), 0) - 1 AS mom_spend_change
FROM (FROM ad_rows UNION ALL BY NAME FROM sales_rows)
