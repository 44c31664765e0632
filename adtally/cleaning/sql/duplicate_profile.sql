-- The exact copies in each feed.
-- uses: feed_counts
SELECT
    feed, raw_rows,
    raw_rows - distinct_rows AS duplicate_rows,
    round((100 * duplicate_rows / nullif(raw_rows, 0))::DECIMAL(38, 10), 1)::DOUBLE AS duplicate_pct,
    distinct_rows AS rows_left
FROM feed_counts
