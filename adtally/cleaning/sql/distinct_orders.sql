-- One row per set of copies, with their number and first arrival.
-- uses: store_cells
SELECT * EXCLUDE (received_at), count(*) AS copies, min(received_at) AS arrived_at
FROM store_cells
GROUP BY ALL
