-- Each bom line's cost per unit of product, share of the product's unit cost and rank.
WITH lines AS (
    SELECT b.product_id, p.product_name, b.material_id, m.material_name, b.quantity_required, m.unit_cost,
           CAST(b.quantity_required * m.unit_cost AS DECIMAL(21,4)) AS line_cost
    FROM bom b
    JOIN products p ON b.product_id = p.product_id
    JOIN materials m ON b.material_id = m.material_id
)
SELECT product_id, product_name, material_id, material_name, quantity_required, unit_cost, line_cost,
       CASE WHEN SUM(line_cost) OVER (PARTITION BY product_id) <> 0
            THEN CAST(line_cost AS DOUBLE) / CAST(SUM(line_cost) OVER (PARTITION BY product_id) AS DOUBLE) END AS cost_share,
       CAST(rank() OVER (PARTITION BY product_id ORDER BY line_cost DESC) AS INTEGER) AS cost_rank
FROM lines
