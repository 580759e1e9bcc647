-- Keys with several values in a column that should depend on them.
-- uses: silver_customers, silver_products, silver_erp_customers, silver_erp_locations
WITH cells (table_name, key_column, key_value, column_name, value, number) AS (
    SELECT 'crm_cust_info', 'cst_key', cst_key, 'cst_id', cst_id::VARCHAR, cst_id FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_id', prd_id::VARCHAR, 'sls_prd_key', sls_prd_key, 0 FROM silver_products
    UNION ALL SELECT 'crm_prd_info', 'sls_prd_key', sls_prd_key, 'cat_id', cat_id, 0 FROM silver_products
    UNION ALL SELECT 'erp_cust_az12', 'cid', cid, 'bdate', bdate::VARCHAR, 0 FROM silver_erp_customers
    UNION ALL SELECT 'erp_cust_az12', 'cid', cid, 'gen', gen, 0 FROM silver_erp_customers
    UNION ALL SELECT 'erp_loc_a101', 'cid', cid, 'cntry', cntry, 0 FROM silver_erp_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id, 'cat', cat, 0 FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id, 'subcat', subcat, 0 FROM erp_px_cat_g1v2
), votes AS (
    SELECT *, count(*) AS n FROM cells WHERE key_value IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT table_name, key_column, key_value, column_name, count(*) AS value_count, sum(n)::BIGINT AS row_count,
    first(value ORDER BY n DESC, number, value) AS usual_value, max(n) AS usual_rows
FROM votes
GROUP BY table_name, key_column, key_value, column_name
HAVING count(*) > 1
