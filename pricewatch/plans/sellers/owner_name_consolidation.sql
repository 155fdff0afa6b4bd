-- The names that each name reaches by single edits, with every pair compared outright.
WITH RECURSIVE sides AS (
    SELECT 'client' AS role, split_part(seller_group, '-', 1) AS side FROM listing_snapshots
    UNION ALL
    SELECT 'representative', substr(seller_group, instr(seller_group, '-') + 1)
    FROM listing_snapshots WHERE contains(seller_group, '-')
), names AS (
    SELECT role, regexp_replace(side, '{{outer_space}}', '', 'g') AS name,
           regexp_replace(lower(strip_accents(side)), '[^a-z0-9]', '', 'g') AS fold, count(*) AS n
    FROM sides WHERE fold <> '' GROUP BY ALL
), links AS (
    SELECT a.role, a.name, b.name AS reached
    FROM names a JOIN names b ON a.role = b.role AND levenshtein(a.fold, b.fold) <= 1
), reach AS (
    FROM links
    UNION
    SELECT reach.role, reach.name, links.reached
    FROM reach JOIN links ON links.role = reach.role AND links.name = reach.reached
)
SELECT own.role, own.name, own.n AS row_count,
       first(other.name ORDER BY other.n DESC, other.name) AS canonical_name,
       count(*) AS spellings, sum(other.n)::BIGINT AS cluster_rows
FROM names own
JOIN reach ON reach.role = own.role AND reach.name = own.name
JOIN names other ON other.role = reach.role AND other.name = reached
GROUP BY ALL
