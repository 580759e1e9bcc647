-- Prices far from the product's lower median.
-- uses: silver_sales
WITH priced AS (FROM silver_sales WHERE sls_prd_key IS NOT NULL AND sls_price > 0), medians AS (
    SELECT sls_prd_key, list(sls_price ORDER BY sls_price)[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY ALL
)
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_price, median_price
FROM priced JOIN medians USING (sls_prd_key)
WHERE sls_price > 5 * median_price OR 5 * sls_price < median_price
