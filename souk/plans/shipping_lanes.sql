-- with: orders_current
WITH points AS (
  SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
  FROM (SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY index) AS place FROM geoloc WHERE geolocation_zip_code_prefix IS NOT NULL)
  WHERE place = 1),
buyers AS (
  SELECT customer_id, customer_state, lat, lng
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY index DESC) AS place FROM customers WHERE customer_id IS NOT NULL)
  LEFT JOIN points ON customer_zip_code_prefix = zip WHERE place = 1 AND customer_state IS NOT NULL),
shops AS (
  SELECT seller_id, seller_state, lat, lng
  FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY index DESC) AS place FROM sellers WHERE seller_id IS NOT NULL)
  LEFT JOIN points ON seller_zip_code_prefix = zip WHERE place = 1 AND seller_state IS NOT NULL),
delivered AS (
  SELECT *, floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400) AS days FROM orders_current)
SELECT seller_state, customer_state, count(*) AS n_items, avg(days) AS avg_delivery_days,
       avg(coalesce(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END, 0)) AS avg_freight,
       avg(CAST(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS INTEGER)) AS late_share,
       avg(2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - s.lng) / 2), 2)))) AS avg_distance_km
FROM order_items i JOIN delivered o ON i.order_id = o.order_id AND days >= 0
JOIN buyers b ON o.customer_id = b.customer_id JOIN shops s ON i.seller_id = s.seller_id
GROUP BY seller_state, customer_state
