-- with: fact_order_items
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, sum(total_price) AS revenue
FROM fact_order_items
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
ORDER BY 1
