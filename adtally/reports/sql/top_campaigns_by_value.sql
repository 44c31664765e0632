-- The five campaigns with most attributed revenue.
-- uses: ad_rows
SELECT
    (row_number() OVER (ORDER BY sum(conversion_value_inr) DESC, campaign_name))::INT AS rank_no,
    campaign_name,
    sum(conversion_value_inr)::DOUBLE AS total_conversion_value_inr
FROM ad_rows
GROUP BY campaign_name
QUALIFY rank_no <= 5
