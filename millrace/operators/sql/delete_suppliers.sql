-- Each supplier is deleted unless a purchase names it.
SELECT s.supplier_id,
       CASE WHEN s.supplier_id IN (SELECT supplier_id FROM purchases WHERE supplier_id IS NOT NULL)
            THEN 'rejected' ELSE 'deleted' END AS outcome
FROM suppliers s
