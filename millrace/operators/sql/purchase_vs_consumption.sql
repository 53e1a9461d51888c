-- Per material, units bought against units used by active orders.
WITH active AS (
    SELECT DISTINCT * FROM production_orders
    WHERE lower(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('in progress', 'completed')
), used AS (
    SELECT b.material_id, SUM(b.quantity_required * o.quantity) AS consumed
    FROM active o JOIN bom b ON o.product_id = b.product_id GROUP BY b.material_id
), bought AS (
    SELECT material_id, SUM(quantity) AS purchased FROM purchases GROUP BY material_id
)
SELECT m.material_id, m.material_name,
       CAST(COALESCE(bought.purchased, 0) AS BIGINT) AS purchased_units,
       CAST(COALESCE(used.consumed, 0) AS DECIMAL(38,2)) AS consumed_units
FROM materials m
LEFT JOIN bought ON m.material_id = bought.material_id
LEFT JOIN used ON m.material_id = used.material_id
