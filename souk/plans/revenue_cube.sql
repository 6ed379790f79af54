-- with: fact_order_items
WITH states AS (
  SELECT customer_id, customer_state
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY index DESC) AS place FROM customers WHERE customer_id IS NOT NULL)
  WHERE place = 1),
rows AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS m, category AS c, customer_state AS s, total_price
  FROM fact_order_items f LEFT JOIN states USING (customer_id))
SELECT m AS year_month, c AS product_category, s AS customer_state, count(*) AS n_rows, sum(total_price) AS revenue
FROM rows GROUP BY CUBE (m, c, s)
HAVING (grouping(m) = 1 OR m IS NOT NULL) AND (grouping(c) = 1 OR c IS NOT NULL) AND (grouping(s) = 1 OR s IS NOT NULL)
