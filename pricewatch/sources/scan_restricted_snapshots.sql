-- The restricted history with typed dates.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(snapshot_date, '{{day_first}}')
         THEN try_strptime(snapshot_date, '%d/%m/%Y')::DATE END AS snapshot_date)
FROM restricted_snapshots
