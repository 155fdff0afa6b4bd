-- Representatives' names that are at most one edit apart.
WITH spellings AS (
    SELECT regexp_extract(seller_group, '(?s)-(.*)', 1) AS name FROM listing_snapshots
)
SELECT * FROM {{near_name_pairs}}
