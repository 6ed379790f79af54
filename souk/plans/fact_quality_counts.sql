-- with: fact_order_items
SELECT count(*) AS n_fact_rows,
       (SELECT count(*) FROM order_items i
         WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id IS NOT DISTINCT FROM i.order_id)) AS n_orphan_items,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS n_undated,
       CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS n_no_category,
       CAST(count(*) FILTER (WHERE product_category_name IS NOT NULL AND product_category_name_english IS NULL) AS BIGINT) AS n_untranslated
FROM fact_order_items
