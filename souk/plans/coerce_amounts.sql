SELECT index, order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       coalesce(CASE WHEN isnan(price) THEN NULL ELSE price END, 0.0) AS price,
       coalesce(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END, 0.0) AS freight_value,
       coalesce(CASE WHEN isnan(price) THEN NULL ELSE price END, 0.0)
       + coalesce(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END, 0.0) AS total_price
FROM order_items
