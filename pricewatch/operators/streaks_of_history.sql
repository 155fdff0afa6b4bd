-- The streak report of a relation named history, which has typed dates.
WITH stated AS (
    SELECT seller, snapshot_date, max(seller_group) AS filled_group
    FROM history
    WHERE seller IS NOT NULL AND snapshot_date IS NOT NULL AND seller_group IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT h.*, s.filled_group,
           count(*) FILTER ((price < suggested_price) IS NOT TRUE) OVER (
               PARTITION BY listing_id ORDER BY h.snapshot_date NULLS FIRST) AS streak_id
    FROM history h
    ASOF LEFT JOIN stated s ON h.seller = s.seller AND h.snapshot_date >= s.snapshot_date
)
SELECT CASE WHEN starts_with(product, '(RESTRITOS)') THEN 'restricted' ELSE 'monitored' END
           AS category,
       product_code, product, price, suggested_price, price_diff, url, seller,
       regexp_extract(filled_group, '^[^-]*') AS client,
       CASE WHEN contains(filled_group, '-')
            THEN substr(filled_group, instr(filled_group, '-') + 1) END AS representative,
       min(snapshot_date) AS first_violation_date,
       max(snapshot_date) AS last_violation_date,
       count(*) AS violation_days,
       listing_id
FROM numbered n
WHERE price < suggested_price AND price_diff < 0
  AND starts_with(product, '(NÃO MONITORADO)') IS NOT TRUE
  AND NOT EXISTS (SELECT 1 FROM excluded_listings x WHERE x.listing_id = n.listing_id)
GROUP BY listing_id, streak_id, filled_group, product_code, product, price, suggested_price,
         price_diff, url, seller
