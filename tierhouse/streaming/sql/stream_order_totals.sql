-- Totals of each order's latest delivery.
-- uses: sales_records
SELECT sls_ord_num AS order_number, extract_dt, count(*) OVER whole_order AS deliveries, min(sls_order_dt) AS order_date,
    count(*) AS line_count, ifnull(sum(sls_sales), 0)::BIGINT AS total_sales
FROM sales_records
WHERE extract_dt IS NOT NULL AND sls_ord_num IS NOT NULL
GROUP BY sls_ord_num, extract_dt
WINDOW whole_order AS (PARTITION BY sls_ord_num)
QUALIFY extract_dt = max(extract_dt) OVER whole_order
