-- A brand's names grouped by shared ad ids.
-- uses: ad_rows
WITH RECURSIVE known AS (
    FROM ad_rows WHERE 'Unknown' NOT IN (brand, campaign_name)
),
campaigns AS (
    SELECT brand, campaign_name AS other, max(date_id) AS last_date, sum(spend_inr) AS spend FROM known GROUP BY ALL
),
ads AS (
    SELECT DISTINCT brand, campaign_name, ad_id FROM known
),
links AS (
    SELECT DISTINCT brand, a.campaign_name AS other, b.campaign_name AS neighbour
    FROM ads a JOIN ads b USING (brand, ad_id)
),
reach(brand, campaign_name, other) AS (
    SELECT brand, other, other FROM campaigns
    UNION
    SELECT brand, campaign_name, neighbour FROM reach JOIN links USING (brand, other)
)
SELECT
    brand, campaign_name,
    first(other ORDER BY last_date DESC, other) AS group_name,
    count(*) AS group_size,
    sum(spend)::DOUBLE AS group_spend_inr
FROM reach JOIN campaigns USING (brand, other)
GROUP BY ALL
