-- Each sales line with the version of its customer that held on the order date.
-- uses: silver_sales, customer_history
SELECT sls_ord_num AS order_number, sls_cust_id AS customer_id, sls_order_dt AS order_date, sls_sales AS sales,
    version_no, valid_from, is_current, cst_marital_status AS marital_status, cst_gndr AS gender
FROM silver_sales
LEFT JOIN customer_history
    ON cst_id = sls_cust_id AND sls_order_dt BETWEEN valid_from AND coalesce(valid_to, 'infinity'::DATE)
