-- Stock of every product and material after applying the status feed in seq
-- order, folding each material one completion at a time with the balance
-- rounded half away from zero after each.
WITH
ord AS (
    SELECT order_id, any_value(product_id) AS product_id, any_value(quantity) AS quantity,
           any_value(CASE lower(trim(status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(12288)))
               WHEN 'pending' THEN 'Pending' WHEN 'in progress' THEN 'In Progress'
               WHEN 'completed' THEN 'Completed' ELSE status END) AS stored
    FROM production_orders GROUP BY order_id
),
ev AS (
    SELECT DISTINCT e.seq, e.order_id,
           CASE lower(trim(e.new_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(12288)))
               WHEN 'pending' THEN 'Pending' WHEN 'in progress' THEN 'In Progress'
               WHEN 'completed' THEN 'Completed' ELSE e.new_status END AS new_status
    FROM status_events e WHERE e.order_id IN (SELECT order_id FROM ord)
),
tr AS (
    SELECT ev.seq, ev.new_status, o.product_id, o.quantity,
           CASE WHEN row_number() OVER w = 1 THEN o.stored ELSE lag(ev.new_status) OVER w END AS old_status
    FROM ev JOIN ord o ON ev.order_id = o.order_id
    WINDOW w AS (PARTITION BY ev.order_id ORDER BY ev.seq)
),
comp AS (
    SELECT seq, product_id, quantity FROM tr
    WHERE new_status = 'Completed' AND old_status IS NOT NULL AND old_status <> 'Completed'
),
mv AS (
    SELECT b.material_id, list(b.quantity_required * c.quantity ORDER BY c.seq) AS ds
    FROM comp c JOIN bom b ON b.product_id = c.product_id
    WHERE b.material_id IN (SELECT material_id FROM materials)
    GROUP BY b.material_id
)
SELECT 'material' AS item_type, m.material_id AS item_id,
       CAST(CASE WHEN mv.ds IS NULL THEN m.stock_quantity
                 ELSE list_reduce(mv.ds, lambda bal, d: round(bal - d, 0), CAST(m.stock_quantity AS DECIMAL(38,2))) END
            AS BIGINT) AS stock_quantity
FROM materials m LEFT JOIN mv ON mv.material_id = m.material_id
UNION ALL
SELECT 'product', p.product_id, CAST(p.stock_quantity + COALESCE(SUM(c.quantity), 0) AS BIGINT)
FROM products p LEFT JOIN comp c ON c.product_id = p.product_id
GROUP BY p.product_id, p.stock_quantity
