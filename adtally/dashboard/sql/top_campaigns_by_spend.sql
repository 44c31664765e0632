-- The five campaigns that spent most.
-- uses: ad_rows
SELECT
    (row_number() OVER (ORDER BY sum(spend_inr) DESC, campaign_name))::INT AS rank_no,
    campaign_name,
    sum(spend_inr)::DOUBLE AS total_spend,
    sum(purchases)::DOUBLE AS total_conversions,
    if(sum(spend_inr) = 0, 0, sum(conversion_value_inr) / sum(spend_inr)) AS roas
FROM ad_rows
GROUP BY campaign_name
QUALIFY rank_no <= 5
