-- Every sales line with its surrogate keys; extract_dt is null for the full extract.
-- uses: sales_records, gold_dim_customers, gold_dim_products
SELECT sls_ord_num AS order_number, customer_key, product_key, sls_order_dt AS order_date, sls_ship_dt AS ship_date,
    sls_due_dt AS due_date, sls_sales AS sales, sls_quantity AS quantity, sls_price AS price, extract_dt, sls_cust_id
FROM sales_records
LEFT JOIN gold_dim_customers ON customer_id = sls_cust_id
LEFT JOIN gold_dim_products ON product_number = sls_prd_key
