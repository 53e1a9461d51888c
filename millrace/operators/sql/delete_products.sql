-- Each product is deleted unless an order names it.
SELECT p.product_id,
       CASE WHEN p.product_id IN (SELECT product_id FROM production_orders WHERE product_id IS NOT NULL)
            THEN 'rejected' ELSE 'deleted' END AS outcome
FROM products p
