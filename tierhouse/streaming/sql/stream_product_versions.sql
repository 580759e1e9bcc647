-- The same rows as a full load gives.
-- uses: silver_products
FROM silver_products
