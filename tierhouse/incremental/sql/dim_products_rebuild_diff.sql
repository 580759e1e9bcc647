-- The product dimension before and after the updates, by product number.
-- uses: silver_products, merge_product_versions
WITH numbered AS (
    SELECT side, sls_prd_key AS product_number, prd_id,
        (prd_id, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt) AS content,
        row_number() OVER (
            PARTITION BY side
            ORDER BY prd_start_dt NULLS FIRST, sls_prd_key NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
                cat_id NULLS FIRST, cat NULLS FIRST, subcat NULLS FIRST, maintenance NULLS FIRST, prd_cost, prd_line
        ) AS key
    FROM (SELECT 1 AS side, * FROM silver_products UNION ALL BY NAME SELECT 2 AS side, * FROM merge_product_versions)
    LEFT JOIN erp_px_cat_g1v2 ON id = cat_id
    WHERE prd_end_dt IS NULL
), firsts AS (
    FROM numbered WHERE product_number IS NOT NULL QUALIFY key = min(key) OVER (PARTITION BY side, product_number)
)
SELECT product_number,
    CASE
        WHEN was.key IS NULL THEN 'added'
        WHEN now.key IS NULL THEN 'removed'
        WHEN was.content IS DISTINCT FROM now.content THEN 'changed'
        WHEN was.key <> now.key THEN 'renumbered'
        ELSE 'same'
    END AS change,
    was.key AS old_key, now.key AS new_key, was.prd_id AS old_product_id, now.prd_id AS new_product_id
FROM (FROM firsts WHERE side = 1) was FULL JOIN (FROM firsts WHERE side = 2) now USING (product_number)
