-- Unit material cost of every product, rounded to cents once after the sum.
SELECT p.product_id, p.product_name,
       CAST(COALESCE(round(c.raw_cost, 2), 0) AS DECIMAL(10,2)) AS material_cost
FROM products p
LEFT JOIN (
    SELECT b.product_id, SUM(b.quantity_required * m.unit_cost) AS raw_cost
    FROM bom b JOIN materials m ON b.material_id = m.material_id
    GROUP BY b.product_id
) c ON p.product_id = c.product_id
