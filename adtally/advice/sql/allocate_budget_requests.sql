-- Every budget request, validated and split by largest remainder.
-- uses: markets
WITH pairs AS (
    SELECT *, sum(weight) OVER (PARTITION BY request_id) AS all_weight
    FROM budget_requests LEFT JOIN markets ON coalesce(region_filter, 'All regions') IN ('All regions', region)
),
shares AS (
    SELECT
        *,
        CASE WHEN coalesce(budget_inr, 0) NOT BETWEEN 10000 AND 50000000 THEN 'invalid_budget'
            WHEN all_weight IS NULL THEN 'no_history'
            WHEN all_weight = 0 THEN 'none_eligible'
            ELSE 'allocated' END AS outcome,
        budget_inr * weight // nullif(all_weight, 0) AS whole,
        budget_inr * weight % nullif(all_weight, 0) AS rest
    FROM pairs
)
SELECT
    request_id, outcome, brand, region,
    (whole + (
        row_number() OVER (PARTITION BY request_id ORDER BY rest DESC, brand, region)
            <= budget_inr - sum(whole) OVER (PARTITION BY request_id)
    )::INT)::BIGINT AS amount_inr
FROM shares
WHERE outcome = 'allocated'
UNION ALL
SELECT DISTINCT request_id, outcome, NULL, NULL, NULL FROM shares WHERE outcome <> 'allocated'
