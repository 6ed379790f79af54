-- with: orders_current
WITH persons AS (
  SELECT customer_id, customer_unique_id
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY index DESC) AS place FROM customers WHERE customer_id IS NOT NULL)
  WHERE place = 1 AND customer_unique_id IS NOT NULL),
bought AS (
  SELECT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS bought
  FROM orders_current JOIN persons USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
cohorts AS (SELECT customer_unique_id, min(bought) AS cohort FROM bought GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(datediff('month', cohort, bought) AS INTEGER) AS months_since,
       count(DISTINCT customer_unique_id) AS n_customers, cohort_size, count(DISTINCT customer_unique_id) / cohort_size AS retention
FROM bought JOIN cohorts USING (customer_unique_id) JOIN sizes USING (cohort)
GROUP BY cohort, bought, cohort_size
