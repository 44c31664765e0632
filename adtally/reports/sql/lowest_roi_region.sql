-- Each quarter's country with the lowest return on investment.
-- uses: ad_rows
SELECT
    year(date_id)::INT AS year, quarter(date_id)::INT AS quarter, region,
    sum(spend_inr)::DOUBLE AS total_spend_inr,
    round((100 * sum(profit_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_roi_pct,
    4 * year + quarter + 1 = (SELECT max(4 * year(date_id) + quarter(date_id)) FROM ad_rows) AS is_last_quarter
FROM ad_rows
GROUP BY year, quarter, region
HAVING total_spend_inr > 0
QUALIFY row_number() OVER (PARTITION BY year, quarter ORDER BY agg_roi_pct, region) = 1
