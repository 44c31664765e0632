-- Each month's campaign with the highest cost per click.
-- uses: ad_rows
SELECT
    month_start, campaign_name,
    sum(spend_inr)::DOUBLE AS total_spend_inr,
    sum(clicks)::DOUBLE AS total_clicks,
    round((sum(spend_inr) / nullif(sum(clicks), 0))::DECIMAL(38, 10), 2)::DOUBLE AS agg_cpc_inr
FROM ad_rows
GROUP BY month_start, campaign_name
HAVING total_clicks > 0
QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY agg_cpc_inr DESC, campaign_name) = 1
