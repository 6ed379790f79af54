-- with: order_delivery_days
SELECT year_month, avg(delivery_days) AS avg_delivery_days
FROM order_delivery_days
WHERE delivery_days >= 0
GROUP BY 1
ORDER BY 1
