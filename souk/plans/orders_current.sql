SELECT index, order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
            THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
       order_approved_at,
       CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
            THEN TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_carrier_date,
       CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
            THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_customer_date,
       CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
            THEN TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS order_estimated_delivery_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY index DESC) AS place FROM order_headers WHERE order_id IS NOT NULL)
WHERE place = 1
