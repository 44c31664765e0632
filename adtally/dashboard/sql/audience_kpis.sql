-- The audience cards.
-- uses: ad_rows
SELECT
    if(sum(clicks) = 0, 0, sum(purchases) / sum(clicks)) AS conversion_rate,
    if(sum(impressions) = 0, 0, 1000 * sum(spend_inr) / sum(impressions)) AS cpm,
    if(sum(impressions) = 0, 0, sum(clicks) / sum(impressions)) AS ctr
FROM ad_rows
