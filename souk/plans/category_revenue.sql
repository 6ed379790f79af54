-- with: fact_order_items
SELECT category AS product_category, sum(total_price) AS revenue
FROM fact_order_items
WHERE category IS NOT NULL
GROUP BY 1
