SELECT 'customers' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM customers)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM customers)) AS n_repeated FROM customers
UNION ALL SELECT 'sellers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM sellers)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM sellers)) FROM sellers
UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM products)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM products)) FROM products
UNION ALL SELECT 'order_headers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM order_headers)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM order_headers)) FROM order_headers
UNION ALL SELECT 'order_items', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM order_items)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM order_items)) FROM order_items
UNION ALL SELECT 'order_pymts', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM order_pymts)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM order_pymts)) FROM order_pymts
UNION ALL SELECT 'order_reviews', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM order_reviews)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM order_reviews)) FROM order_reviews
UNION ALL SELECT 'geoloc', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM geoloc)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM geoloc)) FROM geoloc
UNION ALL SELECT 'category_translation', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM category_translation)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (index) FROM category_translation)) FROM category_translation
