-- The latest delivery of each version id, with intervals closed over all survivors.
-- uses: product_records
SELECT prd_id, cat_id, sls_prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
    lead(prd_start_dt) OVER (
        PARTITION BY prd_key
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost, prd_line,
            extract_dt NULLS FIRST
    ) - 1 AS prd_end_dt,
    extract_dt
FROM (
    FROM product_records
    QUALIFY prd_id IS NULL OR extract_dt IS NOT DISTINCT FROM max(extract_dt) OVER (PARTITION BY prd_id)
)
