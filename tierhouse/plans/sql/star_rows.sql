-- Each fact row with all columns of its two dimension rows.
-- uses: gold_fact_sales
SELECT *, year(order_date)::INT AS order_year, date_trunc('month', order_date)::DATE AS order_month
FROM gold_fact_sales LEFT JOIN gold_dim_customers USING (customer_key) LEFT JOIN gold_dim_products USING (product_key)
