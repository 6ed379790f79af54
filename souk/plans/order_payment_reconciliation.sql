WITH items AS (
  SELECT order_id, count(*) AS n,
         round(sum(CAST(coalesce(CASE WHEN isnan(price) THEN NULL ELSE price END, 0)
                        + coalesce(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END, 0) AS DECIMAL(24, 6))), 2) AS value
  FROM (SELECT DISTINCT * EXCLUDE (index) FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id),
payments AS (
  SELECT order_id, count(*) AS n,
         round(sum(CAST(coalesce(CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END, 0) AS DECIMAL(24, 6))), 2) AS value
  FROM (SELECT DISTINCT * EXCLUDE (index) FROM order_pymts) WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(i.order_id, p.order_id) AS order_id,
       coalesce(i.n, 0) AS n_items, CAST(coalesce(i.value, 0) AS DOUBLE) AS items_value,
       coalesce(p.n, 0) AS n_payments, CAST(coalesce(p.value, 0) AS DOUBLE) AS paid_value,
       CAST(coalesce(p.value, 0) - coalesce(i.value, 0) AS DOUBLE) AS difference
FROM items i FULL JOIN payments p ON i.order_id = p.order_id
