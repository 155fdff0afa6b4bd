-- Each listing's earliest exported sighting of a product that the price list restricts.
SELECT listing_id, snapshot_date AS first_day, e.product_code, seller
FROM (SELECT * FROM {{export_validation}} ANTI JOIN excluded_listings USING (listing_id)) e
ASOF JOIN {{price_versions}} v ON e.product_code = v.product_code AND snapshot_date >= valid_from
WHERE reject_reason IS NULL AND is_restricted
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_date, row_id) = 1
