WITH items AS (
  SELECT index AS index_item, order_id, order_item_id, product_id, seller_id,
         CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) END AS shipping_limit_date,
         price, freight_value
  FROM order_items),
orders AS (
  SELECT index AS index_order, order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
         order_approved_at,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_carrier_date,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_customer_date,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS order_estimated_delivery_date
  FROM order_headers),
lookup AS (
  SELECT DISTINCT product_category_name, product_category_name_english FROM category_translation),
joined AS (
  SELECT i.index_item, i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
         coalesce(CASE WHEN isnan(i.price) THEN NULL ELSE i.price END, 0.0) AS price,
         coalesce(CASE WHEN isnan(i.freight_value) THEN NULL ELSE i.freight_value END, 0.0) AS freight_value,
         o.index_order, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         p.product_category_name, l.product_category_name_english
  FROM items i
  LEFT JOIN orders o ON i.order_id IS NOT DISTINCT FROM o.order_id
  LEFT JOIN (SELECT product_id, product_category_name FROM products) p ON i.product_id IS NOT DISTINCT FROM p.product_id
  LEFT JOIN lookup l ON p.product_category_name IS NOT DISTINCT FROM l.product_category_name)
SELECT *, coalesce(product_category_name_english, product_category_name) AS category,
       price + freight_value AS total_price
FROM joined
