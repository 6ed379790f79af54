WITH items_raw AS (
  SELECT min(index) AS index, order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
  FROM order_items GROUP BY ALL),
orders_raw AS (
  SELECT min(index) AS index, order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM order_headers GROUP BY ALL),
products_raw AS (
  SELECT DISTINCT product_id, product_category_name, product_name_lenght, product_description_lenght,
         product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM products),
items AS (
  SELECT order_id, product_id, price, freight_value FROM items_raw),
orders AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp
  FROM orders_raw),
lookup AS (
  SELECT DISTINCT product_category_name, product_category_name_english FROM category_translation),
fact AS (
  SELECT o.order_purchase_timestamp,
         coalesce(CASE WHEN isnan(i.price) THEN NULL ELSE i.price END, 0.0)
         + coalesce(CASE WHEN isnan(i.freight_value) THEN NULL ELSE i.freight_value END, 0.0) AS total_price
  FROM items i
  LEFT JOIN orders o ON i.order_id IS NOT DISTINCT FROM o.order_id
  LEFT JOIN (SELECT product_id, product_category_name FROM products_raw) p ON i.product_id IS NOT DISTINCT FROM p.product_id
  LEFT JOIN lookup l ON p.product_category_name IS NOT DISTINCT FROM l.product_category_name)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, sum(total_price) AS revenue
FROM fact
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
ORDER BY 1
