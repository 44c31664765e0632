-- The ten campaigns with most conversions.
-- uses: ad_rows
SELECT
    (row_number() OVER (ORDER BY sum(purchases) DESC, campaign_name))::INT AS rank_no,
    campaign_name,
    sum(purchases)::DOUBLE AS total_conversions,
    if(sum(impressions) = 0, 0, sum(clicks) / sum(impressions)) AS ctr,
    if(sum(clicks) = 0, 0, sum(purchases) / sum(clicks)) AS conversion_rate
FROM ad_rows
GROUP BY campaign_name
QUALIFY rank_no <= 10
