-- Monthly store results per brand, channel and country.
-- uses: sales_rows
SELECT
    year(date_id)::INT AS year, month(date_id)::INT AS month, monthname(date_id) AS month_name,
    brand, sales_channel, region,
    sum(total_sales_inr)::DOUBLE AS total_sales_inr,
    sum(returns_inr)::DOUBLE AS total_returns_inr,
    sum(net_revenue_inr)::DOUBLE AS total_net_revenue_inr,
    sum(total_orders)::DOUBLE AS total_orders,
    round((sum(total_sales_inr) / nullif(sum(total_orders), 0))::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value_inr
FROM sales_rows
GROUP BY ALL
