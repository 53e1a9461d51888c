-- NULLs in required columns and strings over their declared length.
SELECT DISTINCT * FROM (
    SELECT 'plants' AS table_name, CAST(plant_id AS VARCHAR) AS row_key, 'plant_name' AS column_name, 'not_null' AS rule FROM plants WHERE plant_name IS NULL
    UNION ALL SELECT 'plants', CAST(plant_id AS VARCHAR), 'plant_id', 'not_null' FROM plants WHERE plant_id IS NULL
    UNION ALL SELECT 'plants', CAST(plant_id AS VARCHAR), 'plant_name', 'too_long' FROM plants WHERE length(plant_name) > 100
    UNION ALL SELECT 'plants', CAST(plant_id AS VARCHAR), 'address', 'too_long' FROM plants WHERE length(address) > 255
    UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), 'supplier_id', 'not_null' FROM suppliers WHERE supplier_id IS NULL
    UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), 'supplier_name', 'not_null' FROM suppliers WHERE supplier_name IS NULL
    UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), 'supplier_name', 'too_long' FROM suppliers WHERE length(supplier_name) > 100
    UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), 'address', 'too_long' FROM suppliers WHERE length(address) > 255
    UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), 'phone_number', 'too_long' FROM suppliers WHERE length(phone_number) > 20
    UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'product_id', 'not_null' FROM products WHERE product_id IS NULL
    UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'product_name', 'not_null' FROM products WHERE product_name IS NULL
    UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'unit_price', 'not_null' FROM products WHERE unit_price IS NULL
    UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'stock_quantity', 'not_null' FROM products WHERE stock_quantity IS NULL
    UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'product_name', 'too_long' FROM products WHERE length(product_name) > 100
    UNION ALL SELECT 'materials', CAST(material_id AS VARCHAR), 'material_id', 'not_null' FROM materials WHERE material_id IS NULL
    UNION ALL SELECT 'materials', CAST(material_id AS VARCHAR), 'material_name', 'not_null' FROM materials WHERE material_name IS NULL
    UNION ALL SELECT 'materials', CAST(material_id AS VARCHAR), 'unit', 'not_null' FROM materials WHERE unit IS NULL
    UNION ALL SELECT 'materials', CAST(material_id AS VARCHAR), 'unit_cost', 'not_null' FROM materials WHERE unit_cost IS NULL
    UNION ALL SELECT 'materials', CAST(material_id AS VARCHAR), 'stock_quantity', 'not_null' FROM materials WHERE stock_quantity IS NULL
    UNION ALL SELECT 'materials', CAST(material_id AS VARCHAR), 'material_name', 'too_long' FROM materials WHERE length(material_name) > 100
    UNION ALL SELECT 'materials', CAST(material_id AS VARCHAR), 'unit', 'too_long' FROM materials WHERE length(unit) > 20
    UNION ALL SELECT 'bom', CAST(product_id AS VARCHAR) || ',' || CAST(material_id AS VARCHAR), 'product_id', 'not_null' FROM bom WHERE product_id IS NULL
    UNION ALL SELECT 'bom', CAST(product_id AS VARCHAR) || ',' || CAST(material_id AS VARCHAR), 'material_id', 'not_null' FROM bom WHERE material_id IS NULL
    UNION ALL SELECT 'bom', CAST(product_id AS VARCHAR) || ',' || CAST(material_id AS VARCHAR), 'quantity_required', 'not_null' FROM bom WHERE quantity_required IS NULL
    UNION ALL SELECT 'purchases', CAST(purchase_id AS VARCHAR), 'purchase_id', 'not_null' FROM purchases WHERE purchase_id IS NULL
    UNION ALL SELECT 'purchases', CAST(purchase_id AS VARCHAR), 'supplier_id', 'not_null' FROM purchases WHERE supplier_id IS NULL
    UNION ALL SELECT 'purchases', CAST(purchase_id AS VARCHAR), 'material_id', 'not_null' FROM purchases WHERE material_id IS NULL
    UNION ALL SELECT 'purchases', CAST(purchase_id AS VARCHAR), 'quantity', 'not_null' FROM purchases WHERE quantity IS NULL
    UNION ALL SELECT 'purchases', CAST(purchase_id AS VARCHAR), 'purchase_date', 'not_null' FROM purchases WHERE purchase_date IS NULL
    UNION ALL SELECT 'purchases', CAST(purchase_id AS VARCHAR), 'total_cost', 'not_null' FROM purchases WHERE total_cost IS NULL
    UNION ALL SELECT 'production_orders', CAST(order_id AS VARCHAR), 'order_id', 'not_null' FROM production_orders WHERE order_id IS NULL
    UNION ALL SELECT 'production_orders', CAST(order_id AS VARCHAR), 'quantity', 'not_null' FROM production_orders WHERE quantity IS NULL
    UNION ALL SELECT 'production_orders', CAST(order_id AS VARCHAR), 'start_date', 'not_null' FROM production_orders WHERE start_date IS NULL
    UNION ALL SELECT 'production_orders', CAST(order_id AS VARCHAR), 'status', 'too_long' FROM production_orders WHERE length(status) > 50
)
