WITH c AS (SELECT customer_zip_code_prefix AS zip, count(*) AS n_customers FROM customers GROUP BY 1),
g AS (SELECT geolocation_zip_code_prefix AS zip, count(*) AS n_points FROM geoloc GROUP BY 1)
SELECT c.zip AS zip_code_prefix, c.n_customers, g.n_points, c.n_customers * g.n_points AS n_rows
FROM c JOIN g ON c.zip IS NOT DISTINCT FROM g.zip
