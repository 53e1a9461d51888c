-- Outcome of appending every distinct stored order to an empty orders table.
WITH batch AS (SELECT DISTINCT * FROM production_orders),
counted AS (SELECT order_id, COUNT(*) AS copies FROM batch GROUP BY order_id),
judged AS (
    SELECT b.order_id,
        list_filter([
            CASE WHEN b.order_id IS NULL OR b.quantity IS NULL OR b.start_date IS NULL THEN 'not_null' END,
            CASE WHEN length(b.status) > 50 THEN 'too_long' END,
            CASE WHEN c.copies > 1 THEN 'repeated_key' END,
            CASE WHEN b.product_id IS NOT NULL AND b.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END,
            CASE WHEN b.plant_id IS NOT NULL AND b.plant_id NOT IN (SELECT plant_id FROM plants) THEN 'unknown_plant' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM batch b LEFT JOIN counted c ON b.order_id = c.order_id
)
SELECT order_id, CASE WHEN len(reasons) = 0 THEN 'appended' ELSE 'rejected' END AS outcome, reasons FROM judged
