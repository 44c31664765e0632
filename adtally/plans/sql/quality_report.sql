-- Every kind of repair, counted per feed.
-- uses: feed_counts, numeric_profile, ad_rows
SELECT feed, 'raw_rows' AS metric, raw_rows AS metric_value FROM feed_counts
UNION ALL SELECT feed, 'duplicates_removed', raw_rows - distinct_rows FROM feed_counts
UNION ALL SELECT feed, 'invalid_dates', distinct_rows - clean_rows FROM feed_counts
UNION ALL SELECT feed, 'clean_rows', clean_rows FROM feed_counts
UNION ALL SELECT feed, 'negative_cells', sum(negative_cells)::BIGINT FROM numeric_profile GROUP BY feed
UNION ALL SELECT 'ads', 'unknown_campaign_names', count(*) FROM ad_rows WHERE campaign_name = 'Unknown'
UNION ALL SELECT 'ads', 'repaired_rows', count(*) FROM ad_rows WHERE metric_recalc_flag = 1
UNION ALL SELECT 'ads', 'unusual_spend_rows', count(*) FROM ad_rows WHERE is_unusual_spend = 1
UNION ALL SELECT 'ads', 'unusual_cpc_rows', count(*) FROM ad_rows WHERE is_unusual_cpc = 1
