-- Rows that are unusual among those of all earlier arrival days.
-- uses: ad_rows
SELECT
    arrived_at::DATE AS arrival_date, date_id, brand, campaign_name, region, spend_inr::DOUBLE AS spend_inr, cpc_inr,
    coalesce(round(abs(spend_inr - avg(spend_inr) OVER past) / nullif(stddev_pop(spend_inr) OVER past, 0), 10) > 2,
        false)::INT AS is_unusual_spend,
    coalesce(round(abs(cpc_inr - avg(cpc_inr) OVER past) / nullif(stddev_pop(cpc_inr) OVER past, 0), 10) > 2,
        false)::INT AS is_unusual_cpc
FROM (SELECT * EXCLUDE (is_unusual_spend, is_unusual_cpc) FROM ad_rows)
WINDOW past AS (ORDER BY arrived_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY is_unusual_spend + is_unusual_cpc > 0
