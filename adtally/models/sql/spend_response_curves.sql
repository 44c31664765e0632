-- Each brand's line through the logarithms of weekly spend and attributed revenue.
-- uses: ad_rows
WITH weekly AS (
    SELECT brand, sum(spend_inr)::DOUBLE AS spend, sum(conversion_value_inr)::DOUBLE AS earned
    FROM ad_rows
    WHERE metric_recalc_flag = 0
    GROUP BY brand, date_trunc('week', date_id)
    HAVING spend > 0 AND earned > 0
)
SELECT
    brand,
    count(*)::INT AS weeks,
    regr_intercept(ln(earned), ln(spend)) AS intercept,
    regr_slope(ln(earned), ln(spend)) AS elasticity,
    avg(spend) AS mean_weekly_spend,
    elasticity * exp(intercept) * pow(mean_weekly_spend, elasticity - 1) AS marginal_roas
FROM weekly
GROUP BY brand
HAVING count(*) >= 8 AND count(DISTINCT spend) > 1
