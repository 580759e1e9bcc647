-- Rule violations per daily extract.
-- uses: sales_records, silver_customers, silver_products
SELECT extract_dt, count(*) AS row_count,
    count(*) FILTER (
        least(raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt) < 19000101
        OR greatest(raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt) > 20500101
    ) AS bad_raw_dates,
    count(*) FILTER (least(sls_ship_dt, sls_due_dt) < sls_order_dt) AS bad_date_order,
    count(*) FILTER ((least(sls_sales, sls_quantity, sls_price) > 0 AND sls_quantity * sls_price = sls_sales) IS NOT TRUE)
        AS bad_amounts,
    count(*) FILTER (cst_id IS NULL) AS unknown_customers, count(*) FILTER (known IS NULL) AS unknown_products
FROM sales_records
LEFT JOIN silver_customers ON cst_id = sls_cust_id
LEFT JOIN (SELECT DISTINCT sls_prd_key AS known FROM silver_products WHERE prd_end_dt IS NULL) ON known = sls_prd_key
WHERE extract_dt IS NOT NULL
GROUP BY extract_dt
