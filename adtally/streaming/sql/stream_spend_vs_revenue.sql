-- Daily spend beside revenue per brand.
-- uses: ad_rows, sales_rows
SELECT
    date_id, brand,
    coalesce(sum(spend_inr), 0)::DOUBLE AS spend_inr,
    coalesce(sum(conversion_value_inr), 0)::DOUBLE AS conversion_value_inr,
    coalesce(sum(total_sales_inr), 0)::DOUBLE AS store_revenue_inr,
    coalesce(sum(net_revenue_inr), 0)::DOUBLE AS net_revenue_inr,
    sum(conversion_value_inr) / nullif(sum(spend_inr), 0) AS roas
FROM (FROM ad_rows UNION ALL BY NAME FROM sales_rows)
GROUP BY ALL
