-- The outcomes of the sixteen silver checks.
-- uses: check_primary_keys, check_value_domains, check_product_costs, check_product_date_order
-- uses: check_raw_sales_dates, check_sales_date_order, check_sales_amounts, check_birth_dates
SELECT check_no, table_name, findings,
    IF(check_no IN (3, 7, 13, 14, 16), 'info', IF(findings = 0, 'pass', 'fail')) AS status
FROM (
    SELECT 1, 'crm_cust_info', count(*) FROM check_primary_keys WHERE layer = 'silver' AND table_name = 'crm_cust_info'
    UNION ALL SELECT 2, 'crm_cust_info', count(*) FROM silver_customers WHERE regexp_matches(cst_key, '^ | $')
    UNION ALL SELECT 3, 'crm_cust_info', count(*) FROM check_value_domains WHERE column_name = 'cst_marital_status'
    UNION ALL
    SELECT 4, 'crm_prd_info', count(*) FROM check_primary_keys WHERE layer = 'silver' AND table_name = 'crm_prd_info'
    UNION ALL SELECT 5, 'crm_prd_info', count(*) FROM silver_products WHERE regexp_matches(prd_nm, '^ | $')
    UNION ALL SELECT 6, 'crm_prd_info', count(*) FROM check_product_costs
    UNION ALL SELECT 7, 'crm_prd_info', count(*) FROM check_value_domains WHERE column_name = 'prd_line'
    UNION ALL SELECT 8, 'crm_prd_info', count(*) FROM check_product_date_order
    UNION ALL
    SELECT 9, 'crm_sales_details', ifnull(sum(row_count), 0)::BIGINT
    FROM check_raw_sales_dates WHERE column_name = 'sls_due_dt'
    UNION ALL SELECT 10, 'crm_sales_details', count(*) FROM check_sales_date_order
    UNION ALL SELECT 11, 'crm_sales_details', count(*) FROM check_sales_amounts
    UNION ALL SELECT 12, 'erp_cust_az12', count(*) FROM check_birth_dates
    UNION ALL SELECT 13, 'erp_cust_az12', count(*) FROM check_value_domains WHERE column_name = 'gen'
    UNION ALL SELECT 14, 'erp_loc_a101', count(*) FROM check_value_domains WHERE column_name = 'cntry'
    UNION ALL
    SELECT 15, 'erp_px_cat_g1v2', count(*)
    FROM erp_px_cat_g1v2 WHERE regexp_matches(concat_ws(chr(10), cat, subcat, maintenance), '(?m)^ | $')
    UNION ALL SELECT 16, 'erp_px_cat_g1v2', count(*) FROM check_value_domains WHERE column_name = 'maintenance'
) checks(check_no, table_name, findings)
