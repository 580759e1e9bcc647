-- Product versions with a negative or missing cost.
-- uses: silver_products
SELECT prd_id, sls_prd_key, prd_start_dt, prd_end_dt, prd_cost FROM silver_products WHERE (prd_cost >= 0) IS NOT TRUE
