-- Spend and conversions per day.
-- uses: ad_rows
SELECT
    date_id,
    sum(spend_inr)::DOUBLE AS total_spend,
    sum(purchases)::DOUBLE AS total_conversions
FROM ad_rows
GROUP BY ALL
