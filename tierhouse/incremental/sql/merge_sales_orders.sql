-- The latest delivery of each order.
-- uses: sales_records
SELECT * EXCLUDE (extract_dt, raw),
    CASE
        WHEN extract_dt IS NULL THEN 'kept'
        WHEN sls_ord_num IS NOT NULL AND bool_or(extract_dt IS NULL) OVER whole_order THEN 'replaced'
        ELSE 'inserted'
    END AS action,
    extract_dt
FROM sales_records
WINDOW whole_order AS (PARTITION BY sls_ord_num)
QUALIFY sls_ord_num IS NULL OR extract_dt IS NOT DISTINCT FROM max(extract_dt) OVER whole_order
