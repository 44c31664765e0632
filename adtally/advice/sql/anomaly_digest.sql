-- Brands and countries among the twenty costliest alerts.
-- uses: anomaly_alerts
WITH members AS (
    SELECT dimension, member, count(*) AS alert_count, sum(spend_inr::DECIMAL(38, 2))::DOUBLE AS spend_inr
    FROM (UNPIVOT anomaly_alerts ON brand, region INTO NAME dimension VALUE member)
    WHERE rank_no <= 20
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY alert_count DESC, spend_inr DESC, member))::INT AS rank_no
FROM members
