-- The price violations of monitored products on the run date.
WITH reported AS (
    SELECT *
    FROM {{judged_sightings}} JOIN {{scan_violation_state}} USING (listing_id)
    WHERE snapshot_date = DATE '2025-03-14' AND NOT restricted AND NOT unmonitored
)
SELECT * FROM {{report_rows}}
