-- The clean ad rows without outlier flags.
-- uses: clean_campaigns
SELECT * EXCLUDE (is_unusual_spend, is_unusual_cpc) FROM clean_campaigns
