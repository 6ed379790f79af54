-- with: orders_current
WITH persons AS (
  SELECT customer_id, customer_unique_id
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY index DESC) AS place FROM customers WHERE customer_id IS NOT NULL)
  WHERE place = 1 AND customer_unique_id IS NOT NULL),
revenue AS (
  SELECT order_id, sum(coalesce(CASE WHEN isnan(price) THEN NULL ELSE price END, 0)
                       + coalesce(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END, 0)) AS revenue
  FROM order_items GROUP BY order_id),
scores AS (
  SELECT order_id, sum(review_score) AS total, count(*) AS n FROM order_reviews WHERE review_score IS NOT NULL GROUP BY order_id)
SELECT customer_unique_id, count(*) AS n_orders,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       coalesce(sum(revenue), 0) AS revenue, sum(total) / sum(n) AS avg_review_score
FROM orders_current JOIN persons USING (customer_id) LEFT JOIN revenue USING (order_id) LEFT JOIN scores USING (order_id)
GROUP BY customer_unique_id
