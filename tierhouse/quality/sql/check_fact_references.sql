-- Fact rows without a dimension row.
-- uses: gold_fact_sales
SELECT *,
    NOT EXISTS (FROM gold_dim_customers d WHERE d.customer_key = f.customer_key) AS missing_customer,
    NOT EXISTS (FROM gold_dim_products d WHERE d.product_key = f.product_key) AS missing_product
FROM gold_fact_sales f
WHERE missing_customer OR missing_product
