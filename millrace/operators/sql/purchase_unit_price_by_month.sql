-- Average price paid per unit, per material and month, against the current unit cost.
WITH monthly AS (
    SELECT material_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
           CAST(COUNT(*) AS BIGINT) AS purchase_rows,
           CAST(SUM(quantity) AS BIGINT) AS units,
           CAST(SUM(total_cost) AS DECIMAL(38,2)) AS spend
    FROM purchases GROUP BY 1, 2
)
SELECT mo.material_id, m.material_name, mo.month, mo.purchase_rows, mo.units, mo.spend,
       CASE WHEN mo.units <> 0 THEN CAST(mo.spend AS DOUBLE) / CAST(mo.units AS DOUBLE) END AS avg_unit_price,
       m.unit_cost,
       CASE WHEN mo.units <> 0 THEN CAST(mo.spend AS DOUBLE) / CAST(mo.units AS DOUBLE) END - CAST(m.unit_cost AS DOUBLE) AS price_gap
FROM monthly mo JOIN materials m ON mo.material_id = m.material_id
