-- Each known country's share of a brand's monthly spend.
-- uses: ad_rows
SELECT
    month_start, brand, region,
    sum(spend_inr)::DOUBLE AS total_spend,
    (sum(sum(spend_inr)) OVER (PARTITION BY month_start, brand))::DOUBLE AS all_regions_spend,
    coalesce(total_spend / nullif(all_regions_spend, 0), 0) AS spend_share
FROM ad_rows
GROUP BY month_start, brand, region
QUALIFY region <> 'Unknown'
