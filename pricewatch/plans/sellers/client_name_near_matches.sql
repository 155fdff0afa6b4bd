-- Client names that are at most one edit apart.
WITH spellings AS (
    SELECT regexp_replace(split_part(seller_group, '-', 1), '{{outer_space}}', '', 'g') AS name
    FROM listing_snapshots
)
SELECT * FROM {{near_name_pairs}}
