-- One row per distinct order and bom line of its product, with quantity and cost needed.
SELECT o.order_id, b.material_id,
       CAST(b.quantity_required * o.quantity AS DECIMAL(21,2)) AS required_quantity,
       CAST(b.quantity_required * o.quantity * m.unit_cost AS DECIMAL(32,4)) AS required_cost
FROM (SELECT DISTINCT * FROM production_orders) o
JOIN bom b ON o.product_id = b.product_id
JOIN materials m ON b.material_id = m.material_id
