-- Null or repeated ids in bronze and silver.
-- uses: silver_customers, silver_products
SELECT layer, table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, cst_id AS key_value FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id FROM silver_customers
    UNION ALL SELECT 'silver', 'crm_prd_info', prd_id FROM silver_products
)
GROUP BY ALL
HAVING row_count <> 1 OR count(key_value) = 0
