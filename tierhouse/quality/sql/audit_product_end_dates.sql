-- Versions whose computed end isn't the source's.
-- uses: closed_products
SELECT prd_id, prd_key, prd_start_dt, source_end_dt, prd_end_dt AS silver_end_dt,
    IF(prd_end_dt IS NULL, 'reopened', IF(source_end_dt IS NULL, 'closed', 'redated')) AS change,
    (source_end_dt < prd_start_dt) IS TRUE AS source_inverted
FROM closed_products
WHERE source_end_dt IS DISTINCT FROM prd_end_dt
