-- Click-through rate per brand.
-- uses: ad_rows
SELECT
    brand,
    sum(clicks)::DOUBLE AS total_clicks,
    sum(impressions)::DOUBLE AS total_impressions,
    round((100 * sum(clicks) / nullif(sum(impressions), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_ctr_pct
FROM ad_rows
GROUP BY ALL
