-- The silver load when impossible dates are refused.
-- uses: load_silver, sales_records
WITH refused AS (
    SELECT count(*) AS n
    FROM sales_records
    WHERE extract_dt IS NULL AND (
        length(raw.sls_order_dt::VARCHAR) = 8 AND sls_order_dt IS NULL
        OR length(raw.sls_ship_dt::VARCHAR) = 8 AND sls_ship_dt IS NULL
        OR length(raw.sls_due_dt::VARCHAR) = 8 AND sls_due_dt IS NULL
    )
)
SELECT step_no, table_name, IF(n = 0 OR step_no < 3, 'loaded', IF(step_no = 3, 'failed', 'skipped')) AS status,
    IF(n = 0 OR step_no < 3, rows_written, NULL) AS rows_written, IF(step_no = 3, n, NULL) AS refused_rows
FROM load_silver, refused
