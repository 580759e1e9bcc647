-- A line is added on its extract day, and withdrawn on the next day that delivers its order.
-- uses: sales_records
WITH lines AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sls_sales, extract_dt AS added_on, (
        SELECT min(later.extract_dt) FROM crm_sales_updates later
        WHERE later.sls_ord_num = line.sls_ord_num AND (line.extract_dt IS NULL OR later.extract_dt > line.extract_dt)
    ) AS withdrawn_on
    FROM sales_records line
)
SELECT extract_dt, order_month,
    count(*) FILTER (added) AS lines_added, ifnull(sum(sls_sales) FILTER (added), 0)::BIGINT AS sales_added,
    count(*) FILTER (NOT added) AS lines_withdrawn,
    ifnull(sum(sls_sales) FILTER (NOT added), 0)::BIGINT AS sales_withdrawn, sales_added - sales_withdrawn AS net_change
FROM (SELECT added_on AS extract_dt, true AS added, * FROM lines UNION ALL SELECT withdrawn_on, false, * FROM lines)
WHERE extract_dt IS NOT NULL
GROUP BY extract_dt, order_month
