-- Each line with the best of all versions that are valid on its day.
-- uses: silver_sales, silver_products
WITH valid AS (
    SELECT DISTINCT ON (sls_prd_key, sls_order_dt) *
    FROM (SELECT DISTINCT sls_prd_key, sls_order_dt FROM silver_sales) JOIN silver_products USING (sls_prd_key)
    WHERE sls_order_dt BETWEEN prd_start_dt AND ifnull(prd_end_dt, sls_order_dt)
    ORDER BY sls_prd_key, sls_order_dt, prd_start_dt DESC, prd_id DESC, prd_cost DESC, cat_id DESC
)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date, sls_quantity AS quantity,
    sls_sales AS sales, prd_id AS product_id, cat_id AS category_id, prd_start_dt AS version_start,
    prd_cost AS unit_cost, sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM silver_sales LEFT JOIN valid USING (sls_prd_key, sls_order_dt)
