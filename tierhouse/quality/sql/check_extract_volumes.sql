-- The rows of each feed on each day of the delivery period, against the feed's median delivery.
WITH counts AS (
    SELECT 'crm_cust_info' AS table_name, extract_dt, count(*) AS n FROM crm_cust_updates GROUP BY extract_dt
    UNION ALL SELECT 'crm_prd_info', extract_dt, count(*) FROM crm_prd_updates GROUP BY extract_dt
    UNION ALL SELECT 'crm_sales_details', extract_dt, count(*) FROM crm_sales_updates GROUP BY extract_dt
), days AS (
    SELECT unnest(generate_series(min(extract_dt), max(extract_dt), INTERVAL 1 DAY))::DATE AS extract_dt FROM counts
)
SELECT table_name, extract_dt, ifnull(n, 0) AS row_count, median(n) OVER (PARTITION BY table_name) AS usual_rows,
    CASE WHEN n IS NULL THEN 'missing' WHEN 2 * n < usual_rows THEN 'low' WHEN n > 2 * usual_rows THEN 'high'
        ELSE 'usual' END AS status
FROM (SELECT unnest(['crm_cust_info', 'crm_prd_info', 'crm_sales_details']) AS table_name, extract_dt FROM days)
LEFT JOIN counts USING (table_name, extract_dt)
