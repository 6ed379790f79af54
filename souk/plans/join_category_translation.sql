-- with: join_product_category
SELECT j.*, l.product_category_name_english,
       coalesce(l.product_category_name_english, j.product_category_name) AS category
FROM join_product_category j
LEFT JOIN (SELECT DISTINCT product_category_name, product_category_name_english FROM category_translation) l
  ON j.product_category_name IS NOT DISTINCT FROM l.product_category_name
