-- The least-squares line of each product's price ratio over time.
SELECT product_code, count(*) AS row_count, count(DISTINCT x) AS day_count,
       regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS level
FROM (SELECT product_code, price::DOUBLE / suggested_price::DOUBLE AS y,
             snapshot_date - DATE '2025-03-14' AS x
      FROM {{judged_sightings}}
      WHERE product_code IS NOT NULL AND price > 0 AND suggested_price > 0)
GROUP BY product_code
HAVING day_count >= 2
