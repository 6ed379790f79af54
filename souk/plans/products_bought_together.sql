WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders_of AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, a.n AS n_orders_a, b.n AS n_orders_b,
       n_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN orders_of a ON product_a = a.product_id JOIN orders_of b ON product_b = b.product_id
