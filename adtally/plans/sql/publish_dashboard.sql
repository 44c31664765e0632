-- Row count and total spend of every dashboard dataset.
-- uses: executive_kpis, daily_trend, top_campaigns_by_spend, status_breakdown, brand_spend_mix
-- uses: region_matrix, channel_revenue, campaign_funnel, campaign_scatter, audience_kpis
FROM (
    SELECT 'executive_kpis', 1, count(*), sum(total_spend) FROM executive_kpis
    UNION ALL SELECT 'daily_trend', 1, count(*), sum(total_spend) FROM daily_trend
    UNION ALL SELECT 'top_campaigns_by_spend', 1, count(*), sum(total_spend) FROM top_campaigns_by_spend
    UNION ALL SELECT 'status_breakdown', 2, count(*), sum(total_spend) FROM status_breakdown
    UNION ALL SELECT 'brand_spend_mix', 2, count(*), sum(total_spend) FROM brand_spend_mix
    UNION ALL SELECT 'region_matrix', 2, count(*), sum(total_spend) FROM region_matrix
    UNION ALL SELECT 'channel_revenue', 2, count(*), NULL FROM channel_revenue
    UNION ALL SELECT 'campaign_funnel', 3, count(*), NULL FROM campaign_funnel
    UNION ALL SELECT 'campaign_scatter', 3, count(*), sum(total_spend) FROM campaign_scatter
    UNION ALL SELECT 'audience_kpis', 3, count(*), NULL FROM audience_kpis
) written(dataset, page_no, row_count, spend_total)
