-- Amounts that are inconsistent after repair.
-- uses: silver_sales
SELECT sls_sales, sls_quantity, sls_price, count(*) AS row_count
FROM silver_sales
WHERE (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_quantity * sls_price = sls_sales) IS NOT TRUE
GROUP BY ALL
