-- Each brand's spend and share.
-- uses: ad_rows
SELECT
    brand,
    sum(spend_inr)::DOUBLE AS total_spend,
    coalesce(sum(spend_inr) / nullif(sum(sum(spend_inr)) OVER (), 0), 0) AS share_of_total
FROM ad_rows
GROUP BY brand
