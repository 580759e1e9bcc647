-- The feeds' columns by position; a number is the most characters that a text column may have.
SELECT feed, step_no, len(columns) AS width, generate_subscripts(columns, 1) AS position,
    split_part(unnest(columns), ' ', 1) AS name, split_part(unnest(columns), ' ', 2) AS type
FROM (VALUES
    ('crm_cust_info', 1, ['cst_id bigint', 'cst_key 15', 'cst_firstname 20', 'cst_lastname 20',
        'cst_marital_status 10', 'cst_gndr 10', 'cst_create_date date']),
    ('crm_prd_info', 2, ['prd_id bigint', 'prd_key 50', 'prd_nm 50', 'prd_cost int', 'prd_line 50',
        'prd_start_dt date', 'prd_end_dt date']),
    ('crm_sales_details', 3, ['sls_ord_num 50', 'sls_prd_key 50', 'sls_cust_id bigint', 'sls_order_dt int',
        'sls_ship_dt int', 'sls_due_dt int', 'sls_sales int', 'sls_quantity int', 'sls_price int']),
    ('erp_cust_az12', 4, ['cid 50', 'bdate date', 'gen 10']),
    ('erp_loc_a101', 5, ['cid 50', 'cntry 50']),
    ('erp_px_cat_g1v2', 6, ['id 50', 'cat 50', 'subcat 50', 'maintenance 50'])
) feeds(feed, step_no, columns)
