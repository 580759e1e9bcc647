-- Padded silver values.
-- uses: silver_customers, silver_products
SELECT *, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM silver_products
    UNION ALL SELECT 'erp_px_cat_g1v2', * FROM (UNPIVOT (SELECT * EXCLUDE (id) FROM erp_px_cat_g1v2) ON COLUMNS(*))
)
WHERE value LIKE ' %' OR value LIKE '% '
GROUP BY ALL
