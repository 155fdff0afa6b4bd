-- The figures of each stored day after the load.
SELECT snapshot_date, loaded_from, count(*) AS row_count,
       (SELECT count(*) FROM {{scan_snapshots}} old
        WHERE old.snapshot_date = stored.snapshot_date AND loaded_from = 'export') AS replaced_rows,
       count(DISTINCT listing_id) AS listing_count,
       sum(price)::DECIMAL(28, 2) AS price_total
FROM {{history_after_day_load}} stored
GROUP BY snapshot_date, loaded_from
