-- Material needed by open orders against stock.
WITH open_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE lower(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('pending', 'in progress')
), need AS (
    SELECT b.material_id, SUM(b.quantity_required * o.quantity) AS req
    FROM open_orders o JOIN bom b ON o.product_id = b.product_id
    GROUP BY b.material_id
)
SELECT m.material_id, m.material_name, m.unit, m.stock_quantity,
       CAST(n.req AS DECIMAL(38,2)) AS open_requirement,
       CAST(GREATEST(n.req - m.stock_quantity, 0) AS DECIMAL(38,2)) AS shortfall
FROM need n JOIN materials m ON n.material_id = m.material_id
WHERE n.req <> 0
