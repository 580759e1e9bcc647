-- Three runs of the daily job: through 2026-01-14, through the end, and once more.
WITH deliveries(table_name, key, day) AS (
    SELECT 'crm_cust_info', cst_id::VARCHAR, extract_dt FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_updates)
    UNION ALL
    SELECT 'crm_prd_info', prd_id::VARCHAR, extract_dt FROM (FROM crm_prd_info UNION ALL BY NAME FROM crm_prd_updates)
    UNION ALL
    SELECT 'crm_sales_details', sls_ord_num, extract_dt
    FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_updates)
), runs AS (
    FROM (VALUES
        (1, DATE '0001-01-01', DATE '2026-01-14'),
        (2, DATE '2026-01-15', DATE '9999-12-31'),
        (3, NULL, DATE '9999-12-31')
    ) r(run_no, new_from, through), (VALUES ('crm_cust_info'), ('crm_prd_info'), ('crm_sales_details')) t(table_name)
), seen AS (
    SELECT run_no, table_name, key, day, day >= new_from AS is_new,
        key IS NULL OR day IS NOT DISTINCT FROM max(day) OVER (PARTITION BY run_no, table_name, key) AS survives
    FROM runs JOIN deliveries USING (table_name)
    WHERE day IS NULL OR day <= through
)
SELECT run_no, table_name, count(DISTINCT day) FILTER (is_new) AS extracts_applied, count(*) FILTER (is_new) AS rows_read,
    IF(table_name = 'crm_cust_info', count(DISTINCT key), count(*) FILTER (survives)) AS row_count
FROM runs LEFT JOIN seen USING (run_no, table_name)
GROUP BY run_no, table_name
