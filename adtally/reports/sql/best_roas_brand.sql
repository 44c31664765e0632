-- The brand with the highest return on ad spend.
-- uses: ad_rows
SELECT
    brand,
    sum(spend_inr)::DOUBLE AS total_spend_inr,
    sum(conversion_value_inr)::DOUBLE AS total_conversion_value_inr,
    round((sum(conversion_value_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_roas
FROM ad_rows
GROUP BY brand
HAVING total_spend_inr > 0
ORDER BY agg_roas DESC, brand
LIMIT 1
