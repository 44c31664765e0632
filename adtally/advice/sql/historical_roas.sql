-- Markets by return, with store revenue attached per ad row.
-- uses: markets, ads_with_sales
SELECT
    (row_number() OVER (ORDER BY historical_roas DESC, brand, region))::INT AS rank_no,
    brand, region,
    spend::DOUBLE AS historical_spend_inr,
    earned::DOUBLE AS historical_conversion_value_inr,
    historical_roas, historical_roi_pct,
    coalesce(revenue, 0)::DOUBLE AS store_revenue_inr
FROM markets JOIN (SELECT brand, region, sum(gross) AS revenue FROM ads_with_sales GROUP BY ALL) USING (brand, region)
