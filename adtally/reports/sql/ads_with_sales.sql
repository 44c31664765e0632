-- Every ad row with its calendar fields and its brand's store totals that day.
-- uses: ad_rows, dim_date, daily_sales
FROM ad_rows JOIN dim_date USING (date_id) LEFT JOIN daily_sales USING (date_id, brand)
