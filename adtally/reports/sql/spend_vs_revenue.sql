-- Monthly spend and revenue, in total and by country.
-- uses: ad_rows, sales_rows
SELECT
    month_start, region,
    coalesce(sum(spend_inr), 0)::DOUBLE AS total_spend_inr,
    coalesce(sum(total_sales_inr), 0)::DOUBLE AS store_revenue_inr
FROM (FROM ad_rows UNION ALL BY NAME FROM sales_rows)
GROUP BY month_start, ROLLUP (region)
