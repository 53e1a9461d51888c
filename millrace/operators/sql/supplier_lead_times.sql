-- Days between one purchase day and the next, per supplier and material.
WITH days AS (
    SELECT DISTINCT supplier_id, material_id, purchase_date FROM purchases
), gaps AS (
    SELECT *, purchase_date - LAG(purchase_date) OVER (PARTITION BY supplier_id, material_id ORDER BY purchase_date) AS gap
    FROM days
)
SELECT g.supplier_id, s.supplier_name, g.material_id, m.material_name, COUNT(*) AS purchase_days,
       MIN(purchase_date), MAX(purchase_date), CAST(MIN(gap) AS INTEGER), AVG(gap), MEDIAN(gap), CAST(MAX(gap) AS INTEGER)
FROM gaps g LEFT JOIN suppliers s ON s.supplier_id = g.supplier_id LEFT JOIN materials m ON m.material_id = g.material_id
GROUP BY ALL
HAVING COUNT(*) > 1
