-- with: category_revenue
SELECT product_category, revenue
FROM category_revenue
ORDER BY revenue DESC, product_category ASC
LIMIT 10
