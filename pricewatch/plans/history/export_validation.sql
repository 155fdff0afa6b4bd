-- Every export row in the history's types, with the reason if it is unusable.
WITH typed AS (
    SELECT row_id, id_anuncio AS listing_id,
           CASE WHEN regexp_full_match(data_coleta, '{{day_first}}')
                THEN try_strptime(data_coleta, '%d/%m/%Y')::DATE END AS snapshot_date,
           cod_produto AS product_code, produto AS product,
           try_cast(preco::VARCHAR AS DECIMAL(18, 2)) AS price,
           try_cast(preco_sugerido::VARCHAR AS DECIMAL(18, 2)) AS suggested_price,
           try_cast(diferenca_preco_sugerido::VARCHAR AS DECIMAL(18, 6)) AS price_diff,
           link AS url, vendedor AS seller, grupo_nome AS seller_group,
           list_count([preco, preco_sugerido, diferenca_preco_sugerido]) AS amounts_sent
    FROM listing_exports
)
SELECT * EXCLUDE (amounts_sent),
       (amounts_sent - list_count([price, suggested_price, price_diff]))::INT AS lost_amounts,
       CASE WHEN regexp_matches(listing_id, '{{non_space}}') IS NOT TRUE THEN 'no_listing_id'
            WHEN snapshot_date IS NULL THEN 'bad_date' END AS reject_reason
FROM typed
