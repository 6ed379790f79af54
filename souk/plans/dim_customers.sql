SELECT c.index AS index_x, c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
       c.customer_state, g.index AS index_y, g.geolocation_zip_code_prefix, g.geolocation_lat, g.geolocation_lng,
       g.geolocation_city, g.geolocation_state
FROM customers c
LEFT JOIN geoloc g ON c.customer_zip_code_prefix IS NOT DISTINCT FROM g.geolocation_zip_code_prefix
