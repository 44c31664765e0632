-- Exact store totals per brand and day.
-- uses: sales_rows
SELECT
    date_id, brand,
    sum(total_sales_inr) AS gross, sum(returns_inr) AS returned, sum(net_revenue_inr) AS net,
    sum(total_orders) AS ordered,
    round((sum(total_sales_inr) / nullif(sum(total_orders), 0))::DECIMAL(38, 10), 2)::DOUBLE AS order_value
FROM sales_rows
GROUP BY ALL
