-- Frequent sets of category ids, grown one id at a time.
-- uses: silver_products
WITH RECURSIVE members AS (
    SELECT DISTINCT sls_ord_num, cat_id
    FROM crm_sales_details JOIN silver_products USING (sls_prd_key)
    WHERE sls_ord_num IS NOT NULL AND prd_end_dt IS NULL
), baskets AS (
    SELECT count(DISTINCT sls_ord_num) AS n FROM members
), held(sls_ord_num, ids) AS (
    SELECT DISTINCT sls_ord_num, []::VARCHAR[] FROM members
    UNION ALL
    SELECT sls_ord_num, grown
    FROM (
        SELECT sls_ord_num, list_append(ids, cat_id) AS grown, count(*) OVER (PARTITION BY ids, cat_id) AS orders
        FROM held JOIN members USING (sls_ord_num)
        WHERE len(ids) = 0 OR cat_id > ids[-1]
    )
    WHERE orders >= 10 AND orders * 1000 >= (SELECT n FROM baskets)
)
SELECT array_to_string(ids, ',') AS category_ids, len(ids)::INT AS set_size, count(*) AS order_count,
    count(*) / (SELECT n FROM baskets) AS support
FROM held
WHERE len(ids) > 0
GROUP BY ids
