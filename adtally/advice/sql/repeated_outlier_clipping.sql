-- Each brand's spend after up to ten passes of outlier removal.
-- uses: ad_rows
WITH RECURSIVE passes(pass_no, brand, spend) AS (
    SELECT 0, brand, spend_inr::DOUBLE FROM ad_rows
    UNION ALL
    SELECT pass_no + 1, brand, spend
    FROM passes
    WHERE pass_no <= 10
    WINDOW own AS (PARTITION BY brand)
    QUALIFY coalesce(round(abs(spend - avg(spend) OVER own) / nullif(stddev_pop(spend) OVER own, 0), 10), 0) <= 3
),
states AS (
    SELECT pass_no, brand, count(*) AS kept, avg(spend) AS mean, stddev_pop(spend) AS deviation FROM passes GROUP BY ALL
)
SELECT
    brand,
    (count(DISTINCT kept) FILTER (pass_no <= 10) - 1)::INT AS rounds,
    max(kept) FILTER (pass_no = 10) AS kept_rows,
    max(kept) - kept_rows AS removed_rows,
    max(mean) FILTER (pass_no = 10) AS mean_spend,
    max(deviation) FILTER (pass_no = 10) AS stddev_spend,
    min(kept) = kept_rows AS converged
FROM states
GROUP BY brand
