-- One row per set of copies, with their number and first arrival.
-- uses: ad_cells
SELECT * EXCLUDE (received_at), count(*) AS copies, min(received_at) AS arrived_at
FROM ad_cells
GROUP BY ALL
