SELECT i.*, p.product_category_name
FROM order_items i
LEFT JOIN (SELECT product_id, product_category_name FROM products) p ON i.product_id IS NOT DISTINCT FROM p.product_id
