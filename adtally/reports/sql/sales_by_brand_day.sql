-- Daily store totals per brand.
-- uses: daily_sales
SELECT
    date_id, brand,
    gross::DOUBLE AS total_sales_inr, returned::DOUBLE AS returns_inr, net::DOUBLE AS net_revenue_inr,
    ordered::DOUBLE AS total_orders, order_value AS avg_order_value_inr
FROM daily_sales
