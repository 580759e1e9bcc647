-- Product pairs that share at least three orders.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY sls_prd_key) AS orders
    FROM (SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_sales_details WHERE sls_ord_num || sls_prd_key IS NOT NULL)
)
SELECT a.sls_prd_key AS product_a, b.sls_prd_key AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
    b.orders AS orders_b, pair_orders * (SELECT count(DISTINCT sls_ord_num) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.sls_ord_num = b.sls_ord_num AND a.sls_prd_key < b.sls_prd_key
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3
