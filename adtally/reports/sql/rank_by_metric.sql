-- The five highest and lowest members on every ratio.
-- uses: ad_rows
WITH periods AS (
    SELECT 'all_time' AS period_name, * FROM ad_rows
    UNION ALL
    SELECT 'last_month', * FROM ad_rows WHERE month_start = (SELECT max(month_start) - INTERVAL 1 MONTH FROM ad_rows)
),
members AS (
    SELECT
        period_name, dimension, member,
        round((100 * sum(clicks) / nullif(sum(impressions), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_ctr_pct,
        round((sum(spend_inr) / nullif(sum(clicks), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_cpc_inr,
        round((1000 * sum(spend_inr) / nullif(sum(impressions), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_cpm_inr,
        round((sum(conversion_value_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 4)::DOUBLE AS agg_roas,
        round((100 * sum(profit_inr) / nullif(sum(spend_inr), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_roi_pct
    FROM (UNPIVOT periods ON brand, region, campaign_name INTO NAME dimension VALUE member)
    GROUP BY ALL
),
entries AS (
    SELECT *, unnest(['highest', 'lowest']) AS direction
    FROM (UNPIVOT members ON COLUMNS('agg_') INTO NAME metric VALUE metric_value)
)
SELECT
    period_name, dimension, metric, direction,
    (row_number() OVER (
        PARTITION BY period_name, dimension, metric, direction
        ORDER BY if(direction = 'highest', -metric_value, metric_value), member
    ))::INT AS rank_no,
    member, metric_value
FROM entries
QUALIFY rank_no <= 5
