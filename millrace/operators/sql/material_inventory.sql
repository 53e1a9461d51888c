-- Stock of every material with its supplier's name.
SELECT m.material_id, m.material_name, m.unit, m.stock_quantity, s.supplier_name
FROM materials m LEFT JOIN suppliers s ON m.supplier_id = s.supplier_id
