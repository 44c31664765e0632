-- The campaign dimension with keys in order of first arrival.
-- uses: ad_rows
SELECT row_number() OVER (ORDER BY first_batch, brand, campaign_name, region, status) AS campaign_id, *
FROM (
    SELECT
        brand, campaign_name, status, region,
        date_trunc('quarter', min(arrived_at))::DATE AS first_batch,
        min(date_id) AS first_seen_date,
        max(date_id) AS last_seen_date
    FROM ad_rows
    GROUP BY ALL
)
