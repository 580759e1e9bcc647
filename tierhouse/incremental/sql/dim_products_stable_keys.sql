-- The product dimension after the updates. A row takes the key of an identical earlier row, else of one with its
-- number and category, else of one with its number. Other rows get new keys.
-- uses: gold_dim_products, merge_product_versions
WITH rebuilt AS (
    SELECT prd_id AS product_id, sls_prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
        cat AS category, subcat AS subcategory, maintenance, prd_cost AS cost, prd_line AS product_line,
        prd_start_dt AS start_date, prd_end_dt AS end_date,
        row_number() OVER (
            ORDER BY prd_start_dt NULLS FIRST, sls_prd_key NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
                cat_id NULLS FIRST, cat NULLS FIRST, subcat NULLS FIRST, maintenance NULLS FIRST, prd_cost, prd_line
        ) AS place
    FROM merge_product_versions LEFT JOIN erp_px_cat_g1v2 ON id = cat_id
    WHERE prd_end_dt IS NULL
), sides AS (
    SELECT 'new' AS side, place AS id, * EXCLUDE (place) FROM rebuilt
    UNION ALL BY NAME SELECT 'old' AS side, product_key AS id, * EXCLUDE (product_key) FROM gold_dim_products
), identical AS (
    SELECT max(id) FILTER (side = 'new') AS place, max(id) FILTER (side = 'old') AS old_key, product_number, category_id
    FROM (
        SELECT *,
            (product_id, product_name, category, subcategory, maintenance, cost, product_line, start_date) AS rest,
            row_number() OVER (PARTITION BY side, product_number, category_id, rest ORDER BY id) AS turn
        FROM sides
    )
    GROUP BY product_number, category_id, rest, turn
), same_category AS (
    SELECT max(place) AS place, max(old_key) AS old_key, product_number
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY place IS NULL, product_number, category_id ORDER BY place, old_key) AS turn
        FROM identical WHERE place + old_key IS NULL
    )
    GROUP BY product_number, category_id, turn
), same_number AS (
    SELECT max(place) AS place, max(old_key) AS old_key
    FROM (
        SELECT *, row_number() OVER (PARTITION BY place IS NULL, product_number ORDER BY place, old_key) AS turn
        FROM same_category WHERE place + old_key IS NULL
    )
    GROUP BY product_number, turn
), paired AS (
    SELECT place, old_key FROM (FROM identical UNION ALL BY NAME FROM same_category UNION ALL BY NAME FROM same_number)
    WHERE place + old_key IS NOT NULL
)
SELECT
    coalesce(old_key, (SELECT count(*) FROM gold_dim_products)
        + row_number() OVER (PARTITION BY old_key ORDER BY place)) AS product_key,
    * EXCLUDE (place, old_key)
FROM rebuilt LEFT JOIN paired USING (place)
