-- Each material is deleted unless a purchase names it.
SELECT m.material_id,
       CASE WHEN m.material_id IN (SELECT material_id FROM purchases WHERE material_id IS NOT NULL)
            THEN 'rejected' ELSE 'deleted' END AS outcome
FROM materials m
