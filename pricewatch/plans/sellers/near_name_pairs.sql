-- Every pair of names of a relation named spellings, compared outright.
WITH names AS (
    SELECT name, regexp_replace(lower(strip_accents(name)), '[^a-z0-9]', '', 'g') AS fold,
           count(*) AS n
    FROM spellings
    GROUP BY ALL
)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.fold, b.fold)::INT AS distance,
       a.n AS rows_a, b.n AS rows_b
FROM names a JOIN names b ON a.name < b.name
WHERE a.fold <> '' AND b.fold <> '' AND distance <= 1
