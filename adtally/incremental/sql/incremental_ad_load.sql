-- The load log, by judging all rows received so far afresh after every quarter.
-- uses: ad_rows
WITH batches AS (
    SELECT date_trunc('quarter', received_at)::DATE AS batch_start, count(*) AS raw_rows FROM ad_export GROUP BY ALL
),
so_far AS (
    SELECT
        batch_start, raw_rows, date_id,
        arrived_at >= batch_start AS is_new,
        abs(spend_inr - avg(spend_inr) OVER batch) / nullif(stddev_pop(spend_inr) OVER batch, 0) AS spend_score,
        abs(cpc_inr - avg(cpc_inr) OVER batch) / nullif(stddev_pop(cpc_inr) OVER batch, 0) AS cpc_score
    FROM batches LEFT JOIN ad_rows ON arrived_at < batch_start + INTERVAL 3 MONTH
    WINDOW batch AS (PARTITION BY batch_start)
)
SELECT
    batch_start, raw_rows,
    count(*) FILTER (is_new) AS inserted_rows,
    count(*) FILTER (is_new AND date_id < batch_start) AS late_rows,
    count(date_id) AS table_rows,
    count(*) FILTER (round(spend_score, 10) > 2) AS unusual_spend_rows,
    count(*) FILTER (round(cpc_score, 10) > 2) AS unusual_cpc_rows
FROM so_far
GROUP BY ALL
