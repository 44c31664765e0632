-- The days of both feeds with their calendar fields.
-- uses: ad_rows, sales_rows
SELECT
    date_id,
    dayofweek(date_id)::INT AS day_of_week,
    strftime(date_id, '%W')::INT AS week,
    month(date_id)::INT AS month,
    monthname(date_id) AS month_name,
    quarter(date_id)::INT AS quarter,
    year(date_id)::INT AS year
FROM (SELECT date_id FROM ad_rows UNION SELECT date_id FROM sales_rows)
