WITH pairs AS (
  SELECT DISTINCT product_category_name, product_category_name_english FROM category_translation)
SELECT product_category_name, count(*) AS n_labels,
       list_sort(list(product_category_name_english) FILTER (WHERE product_category_name_english IS NOT NULL)) AS labels
FROM pairs
GROUP BY 1
HAVING count(*) >= 2
