-- The final balance of every order.
-- uses: sales_rows
SELECT
    order_id,
    min(date_id) AS first_date,
    max(date_id) AS last_date,
    count(*) AS line_count,
    sum(total_sales_inr)::DOUBLE AS total_sales_inr,
    sum(returns_inr)::DOUBLE AS returns_inr,
    sum(net_revenue_inr)::DOUBLE AS net_revenue_inr
FROM sales_rows
WHERE order_id <> 'Unknown'
GROUP BY ALL
