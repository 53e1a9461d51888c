-- Each plant is deleted unless an order names it.
SELECT p.plant_id,
       CASE WHEN p.plant_id IN (SELECT plant_id FROM production_orders WHERE plant_id IS NOT NULL)
            THEN 'rejected' ELSE 'deleted' END AS outcome
FROM plants p
