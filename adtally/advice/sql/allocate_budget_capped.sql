-- 500,000 rupees split by return, under caps.
-- uses: markets
WITH capped AS (
    SELECT brand, region, earned / spend AS roas, 1500000 * (spend / sum(spend) OVER ()) AS cap_inr FROM markets
),
eligible AS (
    FROM capped WHERE roas >= 1
),
judged AS (
    SELECT *, (SELECT sum(least(o.cap_inr, e.cap_inr / e.roas * o.roas)) FROM eligible o) <= 500000 AS at_cap
    FROM eligible e
),
factor AS (
    SELECT (500000 - coalesce(sum(cap_inr) FILTER (at_cap), 0)) / sum(roas) FILTER (NOT at_cap) FROM judged
)
SELECT brand, region, roas, cap_inr, if(at_cap, cap_inr, roas * (FROM factor)) AS amount_inr FROM judged
UNION ALL
SELECT *, 0 FROM capped WHERE roas < 1
