-- The version of each product that takes effect on each day.
SELECT product_code, valid_from, list_price, is_restricted IS TRUE AS is_restricted
FROM price_list
WHERE product_code IS NOT NULL AND valid_from IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_code, valid_from
    ORDER BY list_price DESC NULLS LAST, price_list.is_restricted IS TRUE DESC) = 1
