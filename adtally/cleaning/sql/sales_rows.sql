-- The clean store rows with exact decimal amounts and their arrival.
-- uses: distinct_orders
SELECT
    brand, order_id, sales_channel, region, arrived_at,
    date AS date_id,
    date_trunc('month', date)::DATE AS month_start,
    coalesce(abs(COLUMNS(['total_sales_inr', 'returns_inr', 'total_orders'])), 0),
    coalesce(abs(total_sales_inr), 0) - coalesce(abs(returns_inr), 0) AS net_revenue_inr
FROM distinct_orders
WHERE date IS NOT NULL
