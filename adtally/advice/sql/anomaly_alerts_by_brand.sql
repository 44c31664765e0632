-- The 100 costliest alerts per brand and flag kind.
-- uses: alert_rows
SELECT
    brand, flag_kind,
    (row_number() OVER (
        PARTITION BY brand, flag_kind
        ORDER BY spend_inr DESC, date_id, brand, campaign_name, region, cpc_inr, roas, is_unusual_spend, is_unusual_cpc
    ))::INT AS rank_no,
    * EXCLUDE (brand, flag_kind)
FROM (
    SELECT 'spend' AS flag_kind, * FROM alert_rows WHERE is_unusual_spend = 1
    UNION ALL SELECT 'cpc', * FROM alert_rows WHERE is_unusual_cpc = 1
    UNION ALL SELECT 'either', * FROM alert_rows
)
QUALIFY rank_no <= 100
