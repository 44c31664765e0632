-- The distinct ad labels with dense keys.
-- uses: ad_rows
SELECT row_number() OVER (ORDER BY brand, campaign_name, region, status) AS campaign_id, *
FROM (SELECT DISTINCT brand, campaign_name, status, region FROM ad_rows)
