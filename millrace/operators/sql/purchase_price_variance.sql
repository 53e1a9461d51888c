-- Each purchase's total against quantity at current unit cost.
SELECT p.purchase_id, p.material_id, p.quantity, p.total_cost,
       CAST(p.quantity * m.unit_cost AS DECIMAL(21,2)) AS expected_cost,
       CAST(p.total_cost - p.quantity * m.unit_cost AS DECIMAL(22,2)) AS variance
FROM purchases p JOIN materials m ON p.material_id = m.material_id
