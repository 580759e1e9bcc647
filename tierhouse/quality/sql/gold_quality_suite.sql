-- The outcomes of the six gold checks.
-- uses: check_fact_references
SELECT *, IF(findings = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'customer_key_unique', ifnull(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM gold_dim_customers GROUP BY customer_key)
    UNION ALL
    SELECT 'product_key_unique', ifnull(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM gold_dim_products GROUP BY product_key)
    UNION ALL SELECT 'fact_references', count(*), (SELECT count(*) FROM check_fact_references) FROM gold_fact_sales
    UNION ALL
    SELECT 'fact_null_keys', count(*), count(*) FILTER (order_number IS NULL OR customer_key + product_key IS NULL)
    FROM gold_fact_sales
    UNION ALL
    SELECT 'fact_amounts', count(*),
        count(*) FILTER ((least(sales, quantity, price) > 0 AND quantity * price = sales) IS NOT TRUE)
    FROM gold_fact_sales
    UNION ALL
    SELECT 'fact_date_order', count(*), count(*) FILTER (least(ship_date, due_date) < order_date) FROM gold_fact_sales
) checks(check_name, rows_checked, findings)
