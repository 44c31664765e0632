-- Gross and net revenue per sales channel.
-- uses: sales_rows
SELECT
    sales_channel,
    sum(total_sales_inr)::DOUBLE AS total_store_revenue,
    sum(net_revenue_inr)::DOUBLE AS net_store_revenue
FROM sales_rows
GROUP BY ALL
