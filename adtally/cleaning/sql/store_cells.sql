-- Every raw store row with its cells read but not yet repaired.
-- uses: missing_tokens
WITH present AS (
    SELECT
        CASE WHEN COLUMNS(* EXCLUDE (received_at)) NOT IN (FROM missing_tokens)
            THEN COLUMNS(* EXCLUDE (received_at)) END,
        received_at
    FROM order_export
),
stripped AS (
    SELECT
        list_value(*COLUMNS(* EXCLUDE (received_at))) AS written,
        regexp_replace(COLUMNS(* EXCLUDE (received_at)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        received_at
    FROM present
),
named AS (
    SELECT * RENAME (data_source_name AS brand, country_funnel AS region, order_count AS total_orders) FROM stripped
)
SELECT
    CASE WHEN lower(coalesce(COLUMNS('brand|sales_channel|region'), ''))
            IN ('', 'nan', 'none', 'null', 'na', 'n/a') THEN 'Unknown'
        ELSE list_aggregate(list_transform(
            regexp_extract_all(COLUMNS('brand|sales_channel|region'), '[\p{Lu}\p{Ll}\p{Lt}]+|(?s).'),
            lambda run: upper(run[1]) || lower(run[2:])
        ), 'string_agg', '') END,
    CASE WHEN regexp_full_match(report_date, '\d\d?-\d\d?-\d{4}') AND report_date NOT LIKE '%0000'
        THEN try_strptime(report_date, '%d-%m-%Y')::DATE END AS date,
    CASE WHEN regexp_full_match(COLUMNS('.*_inr|total_orders'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(COLUMNS('.*_inr|total_orders') AS DECIMAL(24, 6)) END,
    COLUMNS('.*_inr|total_orders') IS NULL AS "\0_is_missing",
    report_date IS NULL AS date_is_missing,
    CASE WHEN lower(coalesce(order_id, '')) IN ('', 'nan', 'none', 'null', 'na', 'n/a', 'unknown') THEN 'Unknown'
        WHEN regexp_full_match(order_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND abs(try_cast(order_id AS DECIMAL(38, 18))) < 9223372036854775808
            THEN trunc(order_id::DECIMAL(38, 18))::BIGINT::VARCHAR
        ELSE order_id END AS order_id,
    written,
    received_at
FROM named
