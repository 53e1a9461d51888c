-- References to missing parent rows; NULL references are not orphans.
SELECT DISTINCT * FROM (
    SELECT 'materials' AS table_name, CAST(material_id AS VARCHAR) AS row_key, 'supplier_id' AS column_name, 'orphan' AS rule
    FROM materials c WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
    UNION ALL SELECT 'bom', CAST(product_id AS VARCHAR) || ',' || CAST(material_id AS VARCHAR), 'product_id', 'orphan'
    FROM bom WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'bom', CAST(product_id AS VARCHAR) || ',' || CAST(material_id AS VARCHAR), 'material_id', 'orphan'
    FROM bom WHERE material_id IS NOT NULL AND material_id NOT IN (SELECT material_id FROM materials WHERE material_id IS NOT NULL)
    UNION ALL SELECT 'purchases', CAST(purchase_id AS VARCHAR), 'supplier_id', 'orphan'
    FROM purchases WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
    UNION ALL SELECT 'purchases', CAST(purchase_id AS VARCHAR), 'material_id', 'orphan'
    FROM purchases WHERE material_id IS NOT NULL AND material_id NOT IN (SELECT material_id FROM materials WHERE material_id IS NOT NULL)
    UNION ALL SELECT 'production_orders', CAST(order_id AS VARCHAR), 'product_id', 'orphan'
    FROM production_orders WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'production_orders', CAST(order_id AS VARCHAR), 'plant_id', 'orphan'
    FROM production_orders WHERE plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM plants WHERE plant_id IS NOT NULL)
)
