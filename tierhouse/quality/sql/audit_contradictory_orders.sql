-- Orders with more than one buyer, order date or due date.
-- uses: silver_sales
SELECT sls_ord_num AS order_number, count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS total_sales,
    min(sls_cust_id) AS min_customer_id, max(sls_cust_id) AS max_customer_id,
    min(sls_order_dt) AS min_order_date, max(sls_order_dt) AS max_order_date,
    min(sls_due_dt) AS min_due_date, max(sls_due_dt) AS max_due_date
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING greatest(count(DISTINCT sls_cust_id), count(DISTINCT sls_order_dt), count(DISTINCT sls_due_dt)) > 1
