-- Open orders, whether current stock covers their lines when orders take
-- materials by start date and id, in full.
WITH open_orders AS (
    SELECT DISTINCT order_id, product_id, quantity, start_date
    FROM production_orders
    WHERE lower(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('pending', 'in progress')
), lines AS (
    SELECT o.order_id, b.quantity_required * o.quantity AS need, m.stock_quantity,
           SUM(b.quantity_required * o.quantity) OVER (PARTITION BY b.material_id ORDER BY o.start_date, o.order_id) AS taken
    FROM open_orders o JOIN bom b USING (product_id) JOIN materials m ON m.material_id = b.material_id
)
SELECT o.order_id, o.product_id, o.start_date, COUNT(l.order_id) AS material_lines,
       COUNT(*) FILTER (WHERE l.need > 0 AND l.taken > l.stock_quantity) AS short_lines,
       CASE WHEN COUNT(l.order_id) > 0 THEN COUNT(*) FILTER (WHERE l.need > 0 AND l.taken > l.stock_quantity) = 0 END AS ready
FROM open_orders o LEFT JOIN lines l ON l.order_id = o.order_id
GROUP BY o.order_id, o.product_id, o.start_date
