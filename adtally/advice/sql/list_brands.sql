-- The numbered advertising brands.
-- uses: ad_rows
SELECT (row_number() OVER (ORDER BY brand))::INT AS sort_no, brand
FROM ad_rows
GROUP BY brand
