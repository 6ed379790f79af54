WITH parsed AS (
  SELECT index, order_id,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_customer_date
  FROM order_headers)
SELECT index, order_id, order_purchase_timestamp, order_delivered_customer_date,
       CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS delivery_days,
       strftime(order_purchase_timestamp, '%Y-%m') AS year_month
FROM parsed
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
