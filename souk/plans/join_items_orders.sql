SELECT i.index AS index_item, i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
       i.price, i.freight_value,
       o.index AS index_order, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM order_items i
LEFT JOIN order_headers o ON i.order_id IS NOT DISTINCT FROM o.order_id
