-- The 100 costliest alerts.
-- uses: alert_rows
SELECT
    (row_number() OVER (
        ORDER BY spend_inr DESC, date_id, brand, campaign_name, region, cpc_inr, roas, is_unusual_spend, is_unusual_cpc
    ))::INT AS rank_no,
    *,
    if(is_unusual_spend = 1, 'red', 'amber') AS severity
FROM alert_rows
QUALIFY rank_no <= 100
