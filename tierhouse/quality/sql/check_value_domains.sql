-- The values of silver's code columns.
-- uses: silver_customers, silver_products, silver_erp_customers, silver_erp_locations
SELECT *, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value
    FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM silver_products
    UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM silver_erp_customers
    UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM silver_erp_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
)
GROUP BY ALL
