-- Unknown labels per label column.
-- uses: ad_rows, sales_rows
WITH counted AS (
    SELECT
        'ads' AS feed, count(*) AS row_count,
        count(if(COLUMNS(['brand', 'campaign_name', 'status', 'region']) = 'Unknown', 1, NULL))
    FROM ad_rows
    UNION ALL BY NAME
    SELECT
        'store' AS feed, count(*) AS row_count,
        count(if(COLUMNS(['brand', 'sales_channel', 'region']) = 'Unknown', 1, NULL))
    FROM sales_rows
)
SELECT feed, column_name, row_count, unknown_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (feed, row_count)) INTO NAME column_name VALUE unknown_rows)
