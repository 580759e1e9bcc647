-- Each sales line once, with the key of its customer's most complete row and of its product's newest.
-- uses: silver_sales, gold_dim_customers, gold_dim_products
WITH customers AS (
    SELECT customer_id, first(customer_key ORDER BY gaps, customer_key) AS customer_key
    FROM (
        SELECT *, (coalesce(country, 'n/a') = 'n/a')::INT + (gender = 'n/a')::INT + (birth_date IS NULL)::INT AS gaps
        FROM gold_dim_customers
    )
    GROUP BY customer_id
), products AS (
    SELECT product_number, first(product_key ORDER BY start_date DESC NULLS LAST, product_key) AS product_key
    FROM gold_dim_products
    GROUP BY product_number
)
SELECT sls_ord_num AS order_number, customer_key, product_key, sls_order_dt AS order_date, sls_ship_dt AS ship_date,
    sls_due_dt AS due_date, sls_sales AS sales, sls_quantity AS quantity, sls_price AS price
FROM silver_sales
LEFT JOIN customers ON customer_id = sls_cust_id
LEFT JOIN products ON product_number = sls_prd_key
