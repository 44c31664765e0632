-- 500,000 rupees split by largest remainder.
-- uses: markets
WITH shares AS (
    SELECT
        *,
        500000 * weight // nullif(sum(weight) OVER (), 0) AS whole,
        500000 * weight % nullif(sum(weight) OVER (), 0) AS rest
    FROM markets
),
amounts AS (
    SELECT
        *,
        coalesce(whole + (row_number() OVER (ORDER BY rest DESC, brand, region) <= 500000 - sum(whole) OVER ())::INT, 0)
            AS amount
    FROM shares
)
SELECT
    brand, region, historical_roas,
    amount / 5000 AS allocation_pct,
    amount::BIGINT AS amount_inr,
    CASE WHEN whole IS NULL THEN 'none_eligible'
        WHEN weight > 0 THEN 'weighted_by_roas' ELSE 'negative_roi' END AS reason
FROM amounts
