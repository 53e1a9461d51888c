-- Bom lines naming each material and their summed quantity.
SELECT m.material_id, m.material_name,
       CAST(COUNT(b.product_id) AS BIGINT) AS products_using,
       CAST(COALESCE(SUM(b.quantity_required), 0) AS DECIMAL(20,2)) AS quantity_per_set
FROM materials m LEFT JOIN bom b ON m.material_id = b.material_id
GROUP BY m.material_id, m.material_name
