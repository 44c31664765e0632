-- The store fact without sale_id, whose values are arbitrary.
-- uses: sales_rows, dim_channel
SELECT
    date_id, channel_id, order_id, brand, region,
    total_sales_inr::DOUBLE AS total_sales_inr, returns_inr::DOUBLE AS returns_inr,
    total_orders::DOUBLE AS total_orders,
    net_revenue_inr::DOUBLE AS net_revenue_inr
FROM sales_rows JOIN dim_channel USING (brand, sales_channel)
