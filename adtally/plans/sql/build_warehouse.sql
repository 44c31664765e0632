-- Row counts of the warehouse's tables and views.
-- uses: dim_date, dim_campaign, dim_channel, ad_fact_rows, sales_fact_rows
-- uses: monthly_performance, campaign_performance, region_performance, channel_performance, daily_detail, kpi_summary
SELECT *, row_count > 0 AS passed
FROM (
    SELECT 'dim_date', 'table', count(*) FROM dim_date
    UNION ALL SELECT 'dim_campaign', 'table', count(*) FROM dim_campaign
    UNION ALL SELECT 'dim_channel', 'table', count(*) FROM dim_channel
    UNION ALL SELECT 'fact_campaign_performance', 'table', count(*) FROM ad_fact_rows
    UNION ALL SELECT 'fact_sales', 'table', count(*) FROM sales_fact_rows
    UNION ALL SELECT 'monthly_performance', 'view', count(*) FROM monthly_performance
    UNION ALL SELECT 'campaign_performance', 'view', count(*) FROM campaign_performance
    UNION ALL SELECT 'region_performance', 'view', count(*) FROM region_performance
    UNION ALL SELECT 'channel_performance', 'view', count(*) FROM channel_performance
    UNION ALL SELECT 'daily_detail', 'view', count(*) FROM daily_detail
    UNION ALL SELECT 'kpi_summary', 'view', count(*) FROM kpi_summary
) counted(relation_name, kind, row_count)
