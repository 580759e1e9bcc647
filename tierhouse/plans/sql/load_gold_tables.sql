-- Size and keys of the three gold tables.
-- uses: gold_fact_sales
SELECT 1 AS step_no, 'dim_customers' AS table_name, count(*) AS row_count,
    count(DISTINCT customer_key) AS customer_keys, NULL::BIGINT AS product_keys, NULL::BIGINT AS total_sales
FROM gold_dim_customers
UNION ALL
SELECT 2, 'dim_products', count(*), NULL, count(DISTINCT product_key), NULL FROM gold_dim_products
UNION ALL
SELECT 3, 'fact_sales', count(*), count(DISTINCT customer_key), count(DISTINCT product_key),
    ifnull(sum(sales), 0)::BIGINT
FROM gold_fact_sales
