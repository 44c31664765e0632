-- Spells of equal status per campaign.
-- uses: ad_rows
WITH days AS (
    SELECT brand, campaign_name, date_id, min(status) AS status
    FROM ad_rows
    WHERE 'Unknown' NOT IN (brand, campaign_name, status)
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY brand, campaign_name ORDER BY date_id)
            - row_number() OVER (PARTITION BY brand, campaign_name, status ORDER BY date_id) AS island
    FROM days
)
SELECT
    brand, campaign_name, status,
    min(date_id) AS valid_from,
    lead(min(date_id)) OVER (PARTITION BY brand, campaign_name ORDER BY min(date_id)) AS valid_to,
    count(*)::INT AS observed_days
FROM islands
GROUP BY brand, campaign_name, status, island
