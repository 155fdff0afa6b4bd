-- Daily report rows from a relation named reported, which holds sightings with their state.
SELECT substr(seller_group, instr(seller_group, '-') + 1) AS representative,
       split_part(seller_group, '-', 1) AS client,
       product_code, product, url, seller, price, suggested_price,
       regexp_replace(round(price_diff, 2)::VARCHAR, '0$', '') AS price_diff_text,
       first_violation_date, violation_days,
       CASE WHEN violation_days >= 1
            THEN ['low', 'medium', 'high'][least(violation_days, 3)] END AS severity,
       CASE WHEN violation_days >= 1
            THEN ['e2f2d3', 'fcd4b4', 'FF7E7E'][least(violation_days, 3)] END AS colour,
       listing_id
FROM reported
WHERE contains(seller_group, '-')
