-- Key values held by more than one row, and tables with a NULL key part.
WITH keyed AS (
    SELECT 'plants' AS table_name, 'plant_id' AS column_name, CAST(plant_id AS VARCHAR) AS row_key, plant_id IS NULL AS has_null FROM plants
    UNION ALL SELECT 'suppliers', 'supplier_id', CAST(supplier_id AS VARCHAR), supplier_id IS NULL FROM suppliers
    UNION ALL SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), product_id IS NULL FROM products
    UNION ALL SELECT 'materials', 'material_id', CAST(material_id AS VARCHAR), material_id IS NULL FROM materials
    UNION ALL SELECT 'bom', 'product_id,material_id', CAST(product_id AS VARCHAR) || ',' || CAST(material_id AS VARCHAR),
                     product_id IS NULL OR material_id IS NULL FROM bom
    UNION ALL SELECT 'purchases', 'purchase_id', CAST(purchase_id AS VARCHAR), purchase_id IS NULL FROM purchases
    UNION ALL SELECT 'production_orders', 'order_id', CAST(order_id AS VARCHAR), order_id IS NULL FROM production_orders
)
SELECT table_name, row_key, column_name, 'repeated_key' AS rule
FROM keyed WHERE NOT has_null GROUP BY table_name, row_key, column_name HAVING COUNT(*) > 1
UNION ALL
SELECT DISTINCT table_name, CAST(NULL AS VARCHAR), column_name, 'null_key' FROM keyed WHERE has_null
