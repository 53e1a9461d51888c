-- Orders with the status of their latest event, or their normalized stored status.
WITH ev AS (
    SELECT DISTINCT seq, order_id, new_status FROM status_events
    WHERE order_id IN (SELECT order_id FROM production_orders)
), latest AS (
    SELECT order_id, arg_max_null(new_status, seq) AS new_status FROM ev GROUP BY order_id
)
SELECT o.order_id, o.product_id, o.plant_id, o.quantity, o.start_date,
       CASE WHEN l.order_id IS NOT NULL THEN
           CASE lower(regexp_replace(l.new_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
               WHEN 'pending' THEN 'Pending' WHEN 'in progress' THEN 'In Progress'
               WHEN 'completed' THEN 'Completed' ELSE l.new_status END
       ELSE
           CASE lower(regexp_replace(o.status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
               WHEN 'pending' THEN 'Pending' WHEN 'in progress' THEN 'In Progress'
               WHEN 'completed' THEN 'Completed' ELSE o.status END
       END AS status
FROM (SELECT DISTINCT * FROM production_orders) o
LEFT JOIN latest l ON o.order_id = l.order_id
