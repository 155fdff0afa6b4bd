-- All pairs of sellers with similar assortments, of which the job may miss a few.
WITH offered AS (
    SELECT seller, product_code, count(*) OVER (PARTITION BY seller) AS size
    FROM (SELECT DISTINCT seller, product_code FROM listing_snapshots
          WHERE seller IS NOT NULL AND product_code IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.seller AS seller_a, b.seller AS seller_b, count(*) AS shared_products,
       a.size + b.size - count(*) AS all_products, shared_products / all_products AS similarity
FROM offered a JOIN offered b ON a.product_code = b.product_code AND a.seller < b.seller
GROUP BY a.seller, b.seller, a.size, b.size
HAVING 10 * shared_products >= 7 * all_products
