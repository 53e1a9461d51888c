-- Hours from an order's first status event to its first completion event.
SELECT e.order_id, MIN(e.event_ts) AS first_event_ts,
       MIN(e.event_ts) FILTER (WHERE lower(regexp_replace(e.new_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'completed') AS completed_ts,
       CAST(epoch_us(MIN(e.event_ts) FILTER (WHERE lower(regexp_replace(e.new_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'completed'))
            - epoch_us(MIN(e.event_ts)) AS DOUBLE) / 3.6e9 AS cycle_hours
FROM status_events e
WHERE e.order_id IN (SELECT order_id FROM production_orders)
GROUP BY e.order_id
HAVING completed_ts IS NOT NULL
