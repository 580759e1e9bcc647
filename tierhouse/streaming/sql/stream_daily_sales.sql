-- Totals of the distinct raw lines per order date.
-- uses: sales_records
SELECT sls_order_dt AS order_date, count(*) AS line_count, ifnull(sum(sls_sales), 0)::BIGINT AS total_sales,
    ifnull(sum(sls_quantity), 0)::BIGINT AS total_quantity
FROM (SELECT DISTINCT * FROM sales_records WHERE extract_dt IS NULL)
GROUP BY ALL
