-- Stock value of every product and material.
SELECT 'product' AS item_type, product_id AS item_id, product_name AS item_name, stock_quantity,
       unit_price AS unit_value, CAST(stock_quantity * unit_price AS DECIMAL(21,2)) AS stock_value
FROM products
UNION ALL
SELECT 'material', material_id, material_name, stock_quantity, unit_cost,
       CAST(stock_quantity * unit_cost AS DECIMAL(21,2))
FROM materials
