-- The distinct brands and channels with dense keys.
-- uses: sales_rows
SELECT row_number() OVER (ORDER BY brand, sales_channel) AS channel_id, *
FROM (SELECT DISTINCT brand, sales_channel FROM sales_rows)
