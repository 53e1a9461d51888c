-- Unit price against unit material cost.
WITH cost AS (
    SELECT p.product_id, p.product_name, p.unit_price,
           CAST(COALESCE(round(c.raw_cost, 2), 0) AS DECIMAL(10,2)) AS material_cost
    FROM products p
    LEFT JOIN (
        SELECT b.product_id, SUM(b.quantity_required * m.unit_cost) AS raw_cost
        FROM bom b JOIN materials m ON b.material_id = m.material_id
        GROUP BY b.product_id
    ) c ON p.product_id = c.product_id
)
SELECT product_id, product_name, unit_price, material_cost,
       CAST(unit_price - material_cost AS DECIMAL(11,2)) AS margin
FROM cost
