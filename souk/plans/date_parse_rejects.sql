WITH texts AS (
  SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, index, order_purchase_timestamp AS raw_value FROM order_headers
  UNION ALL SELECT 'order_headers', 'order_delivered_carrier_date', index, order_delivered_carrier_date FROM order_headers
  UNION ALL SELECT 'order_headers', 'order_delivered_customer_date', index, order_delivered_customer_date FROM order_headers
  UNION ALL SELECT 'order_headers', 'order_estimated_delivery_date', index, order_estimated_delivery_date FROM order_headers
  UNION ALL SELECT 'order_items', 'shipping_limit_date', index, shipping_limit_date FROM order_items
  UNION ALL SELECT 'order_reviews', 'review_creation_date', index, review_creation_date FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'review_answer_timestamp', index, review_answer_timestamp FROM order_reviews)
SELECT table_name, column_name, index, raw_value
FROM texts
WHERE raw_value IS NOT NULL
  AND (CASE WHEN regexp_full_match(raw_value, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
            THEN TRY_CAST(replace(raw_value, 'T', ' ') AS TIMESTAMP) END) IS NULL
