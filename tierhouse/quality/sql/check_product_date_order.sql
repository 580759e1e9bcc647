-- Product versions that end before they start.
-- uses: silver_products
FROM silver_products WHERE prd_start_dt > prd_end_dt
