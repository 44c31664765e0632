-- The clean store table.
-- uses: sales_rows
SELECT
    brand, date_id AS date, order_id, sales_channel, region,
    total_sales_inr::DOUBLE AS total_sales_inr, returns_inr::DOUBLE AS returns_inr,
    total_orders::DOUBLE AS total_orders
FROM sales_rows
