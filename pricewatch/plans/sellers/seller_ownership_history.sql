-- Runs of days on which a seller had the same group.
WITH stated AS (
    SELECT seller, snapshot_date, max(seller_group) AS seller_group
    FROM {{judged_sightings}}
    WHERE seller IS NOT NULL AND seller_group IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY seller ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY seller, seller_group ORDER BY snapshot_date) AS run
    FROM stated
)
SELECT seller, (row_number() OVER in_time)::INT AS version_no,
       min(snapshot_date) AS valid_from, lead(min(snapshot_date)) OVER in_time AS valid_to,
       seller_group,
       split_part(seller_group, '-', 1) AS client,
       CASE WHEN contains(seller_group, '-')
            THEN substr(seller_group, instr(seller_group, '-') + 1) END AS representative
FROM runs
GROUP BY seller, seller_group, run
WINDOW in_time AS (PARTITION BY seller ORDER BY min(snapshot_date))
