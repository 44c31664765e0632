-- Spend and attributed revenue per status.
-- uses: ad_rows
SELECT
    status,
    sum(spend_inr)::DOUBLE AS total_spend,
    sum(conversion_value_inr)::DOUBLE AS total_conversion_value
FROM ad_rows
GROUP BY ALL
