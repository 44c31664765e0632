-- Every raw ad row with its cells read but not yet repaired.
-- uses: missing_tokens
WITH present AS (
    SELECT
        CASE WHEN COLUMNS(* EXCLUDE (ad_id, received_at)) NOT IN (FROM missing_tokens)
            THEN COLUMNS(* EXCLUDE (ad_id, received_at)) END,
        ad_id, received_at
    FROM ad_export
),
stripped AS (
    SELECT
        list_value(*COLUMNS(* EXCLUDE (ad_id, received_at))) AS written,
        regexp_replace(COLUMNS(* EXCLUDE (ad_id, received_at)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        ad_id, received_at
    FROM present
),
named AS (
    SELECT * RENAME (
        data_source_name AS brand, campaign_effective_status AS status, country_funnel AS region,
        amount_spent_inr AS spend_inr, clicks_all AS clicks, purchases_conversion_value_inr AS conversion_value_inr
    ) FROM stripped
)
SELECT
    CASE WHEN lower(coalesce(COLUMNS('brand|campaign_name|status|region'), ''))
            IN ('', 'nan', 'none', 'null', 'na', 'n/a') THEN 'Unknown'
        ELSE list_aggregate(list_transform(
            regexp_extract_all(COLUMNS('brand|campaign_name|status|region'), '[\p{Lu}\p{Ll}\p{Lt}]+|(?s).'),
            lambda run: upper(run[1]) || lower(run[2:])
        ), 'string_agg', '') END,
    CASE WHEN regexp_full_match(report_date, '\d\d?-\d\d?-\d{4}') AND report_date NOT LIKE '%0000'
        THEN try_strptime(report_date, '%d-%m-%Y')::DATE END AS date,
    CASE WHEN regexp_full_match(COLUMNS('.*_inr|impressions|clicks|purchases'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(COLUMNS('.*_inr|impressions|clicks|purchases') AS DECIMAL(24, 6)) END,
    COLUMNS('.*_inr|impressions|clicks|purchases') IS NULL AS "\0_is_missing",
    report_date IS NULL AS date_is_missing,
    written,
    ad_id, received_at
FROM named
