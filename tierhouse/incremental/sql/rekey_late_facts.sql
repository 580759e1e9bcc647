-- Facts whose customer was unknown, with the key that arrived later.
-- uses: fact_records, extend_customer_keys
SELECT order_number, sls_cust_id AS customer_id, added.customer_key, product_key, order_date, sales,
    added_dt AS resolved_dt, (added_dt - order_date)::INT AS days_waited
FROM fact_records facts LEFT JOIN extend_customer_keys added ON added.customer_id = sls_cust_id
WHERE extract_dt IS NULL AND facts.customer_key IS NULL AND sls_cust_id IS NOT NULL
