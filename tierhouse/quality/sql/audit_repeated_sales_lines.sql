-- Products on several lines of one order.
-- uses: silver_sales
SELECT sls_ord_num, sls_prd_key, count(*) AS line_count, count(*) FILTER (copy_no = 1) AS distinct_lines,
    ifnull(sum(sls_sales) FILTER (copy_no > 1), 0)::BIGINT AS copied_sales
FROM (SELECT *, row_number() OVER (PARTITION BY line) AS copy_no FROM silver_sales line)
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
