SELECT index, order_id,
       (price IS NULL OR isnan(price)) AS price_missing,
       (freight_value IS NULL OR isnan(freight_value)) AS freight_missing
FROM order_items
WHERE price IS NULL OR isnan(price) OR freight_value IS NULL OR isnan(freight_value)
