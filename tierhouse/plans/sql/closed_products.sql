-- The product versions of the full extract with both the source's end and the computed one.
-- uses: product_records
SELECT * EXCLUDE (extract_dt),
    lead(prd_start_dt) OVER (
        PARTITION BY prd_key
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost, prd_line,
            source_end_dt NULLS FIRST
    ) - 1 AS prd_end_dt
FROM product_records
WHERE extract_dt IS NULL
