-- Invalid dates and the span of valid ones.
-- uses: feed_counts
SELECT feed, distinct_rows, distinct_rows - clean_rows AS invalid_dates, first_date, last_date
FROM feed_counts
