-- Dated sightings with the compliance rules applied and their own group split.
SELECT *,
       date_trunc('month', snapshot_date)::DATE AS month_start,
       (price < suggested_price AND price_diff < 0) IS TRUE AS violates,
       starts_with(product, '(RESTRITOS)') IS TRUE AS restricted,
       starts_with(product, '(NÃO MONITORADO)') IS TRUE AS unmonitored,
       CASE WHEN contains(seller_group, '-') THEN split_part(seller_group, '-', 1) END AS client,
       CASE WHEN contains(seller_group, '-')
            THEN substr(seller_group, instr(seller_group, '-') + 1) END AS representative
FROM {{scan_snapshots}}
WHERE snapshot_date IS NOT NULL
