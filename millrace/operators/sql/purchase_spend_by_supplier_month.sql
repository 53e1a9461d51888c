-- Monthly purchase rows, units and spend per supplier.
SELECT p.supplier_id, s.supplier_name, CAST(date_trunc('month', p.purchase_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS purchase_rows,
       CAST(SUM(p.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(p.total_cost) AS DECIMAL(38,2)) AS total_spend
FROM purchases p LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
GROUP BY p.supplier_id, s.supplier_name, CAST(date_trunc('month', p.purchase_date) AS DATE)
