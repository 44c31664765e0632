-- Days far from the campaign's previous four weeks.
-- uses: ad_rows
WITH days AS (
    SELECT brand, campaign_name, date_id, sum(spend_inr)::DOUBLE AS spend_inr
    FROM ad_rows
    WHERE 'Unknown' NOT IN (brand, campaign_name)
    GROUP BY ALL
)
SELECT
    brand, campaign_name, today.date_id, today.spend_inr,
    count(*)::INT AS baseline_days,
    avg(earlier.spend_inr) AS baseline_mean,
    (today.spend_inr - baseline_mean) / stddev_pop(earlier.spend_inr) AS spend_z
FROM days today JOIN days earlier USING (brand, campaign_name)
WHERE today.date_id - earlier.date_id BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4
HAVING baseline_days >= 7 AND count(DISTINCT earlier.spend_inr) > 1 AND round(abs(spend_z), 10) > 2
