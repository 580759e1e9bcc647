-- Every sales line, cleaned, beside its raw form; extract_dt is null for the full extract.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    IF(raw.sls_order_dt BETWEEN 10000000 AND 99999999, try_strptime(raw.sls_order_dt::VARCHAR, '%Y%m%d'), NULL)::DATE
        AS sls_order_dt,
    IF(raw.sls_ship_dt BETWEEN 10000000 AND 99999999, try_strptime(raw.sls_ship_dt::VARCHAR, '%Y%m%d'), NULL)::DATE
        AS sls_ship_dt,
    IF(raw.sls_due_dt BETWEEN 10000000 AND 99999999, try_strptime(raw.sls_due_dt::VARCHAR, '%Y%m%d'), NULL)::DATE
        AS sls_due_dt,
    CASE
        WHEN raw.sls_quantity IS NOT NULL AND raw.sls_price IS NOT NULL THEN raw.sls_quantity * abs(raw.sls_price::BIGINT)
        WHEN raw.sls_sales > 0 THEN raw.sls_sales
    END AS sls_sales,
    sls_quantity,
    IF(raw.sls_price > 0, raw.sls_price, raw.sls_sales::BIGINT // nullif(raw.sls_quantity, 0)) AS sls_price,
    extract_dt, raw
FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_updates) raw
