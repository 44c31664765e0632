-- The clean ad rows with exact decimal amounts, their ad id and their arrival.
-- uses: distinct_ads
WITH repaired AS (
    SELECT
        brand, campaign_name, status, region, ad_id, arrived_at,
        date AS date_id,
        date_trunc('month', date)::DATE AS month_start,
        coalesce(abs(COLUMNS(['spend_inr', 'impressions', 'clicks', 'purchases', 'conversion_value_inr'])), 0),
        CASE WHEN spend_inr >= 0 AND impressions >= 0 AND clicks >= 0 AND purchases >= 0 AND conversion_value_inr >= 0
            THEN 0 ELSE 1 END AS metric_recalc_flag
    FROM distinct_ads
    WHERE date IS NOT NULL
),
rated AS (
    SELECT
        *,
        conversion_value_inr - spend_inr AS profit_inr,
        coalesce(100 * clicks / nullif(impressions, 0), 0) AS ctr_pct,
        coalesce(spend_inr / nullif(clicks, 0), 0) AS cpc_inr,
        coalesce(1000 * spend_inr / nullif(impressions, 0), 0) AS cpm_inr,
        coalesce(conversion_value_inr / nullif(spend_inr, 0), 0) AS roas,
        coalesce(100 * (conversion_value_inr - spend_inr) / nullif(spend_inr, 0), 0) AS roi_pct
    FROM repaired
),
scored AS (
    SELECT
        *,
        coalesce((spend_inr - avg(spend_inr) OVER ()) / nullif(stddev_pop(spend_inr) OVER (), 0), 0) AS spend_z,
        coalesce((cpc_inr - avg(cpc_inr) OVER ()) / nullif(stddev_pop(cpc_inr) OVER (), 0), 0) AS cpc_z
    FROM rated
)
SELECT *, (round(abs(spend_z), 10) > 2)::INT AS is_unusual_spend, (round(abs(cpc_z), 10) > 2)::INT AS is_unusual_cpc
FROM scored
