-- Completed orders, units and value per plant and start month.
SELECT pl.plant_id, pl.plant_name, CAST(date_trunc('month', o.start_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS completed_orders,
       CAST(SUM(o.quantity) AS BIGINT) AS units,
       CAST(SUM(o.quantity * p.unit_price) AS DECIMAL(38,2)) AS value
FROM (SELECT DISTINCT * FROM production_orders) o
JOIN products p ON o.product_id = p.product_id
JOIN plants pl ON o.plant_id = pl.plant_id
WHERE lower(regexp_replace(o.status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'completed'
GROUP BY pl.plant_id, pl.plant_name, CAST(date_trunc('month', o.start_date) AS DATE)
