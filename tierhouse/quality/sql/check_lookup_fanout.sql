-- Repeated keys in looked-up tables.
-- uses: silver_sales, gold_dim_customers, gold_dim_products
SELECT lookup, key_value, count(*) FILTER (NOT seeks) AS lookup_rows, count(*) FILTER (seeks) AS seeking_rows,
    seeking_rows * (lookup_rows - 1) AS extra_rows
FROM (
    SELECT 'erp_customer' AS lookup, cid AS key_value, false AS seeks FROM silver_erp_customers
    UNION ALL SELECT 'erp_customer', cst_key, true FROM silver_customers
    UNION ALL SELECT 'erp_location', cid, false FROM silver_erp_locations
    UNION ALL SELECT 'erp_location', cst_key, true FROM silver_customers
    UNION ALL SELECT 'category', id, false FROM erp_px_cat_g1v2
    UNION ALL SELECT 'category', cat_id, true FROM silver_products WHERE prd_end_dt IS NULL
    UNION ALL SELECT 'dim_customer', customer_id::VARCHAR, false FROM gold_dim_customers
    UNION ALL SELECT 'dim_customer', sls_cust_id::VARCHAR, true FROM silver_sales
    UNION ALL SELECT 'dim_product', product_number, false FROM gold_dim_products
    UNION ALL SELECT 'dim_product', sls_prd_key, true FROM silver_sales
)
WHERE key_value IS NOT NULL
GROUP BY lookup, key_value
HAVING lookup_rows > 1
