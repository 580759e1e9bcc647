-- Monthly rows and amounts in each layer.
-- uses: gold_fact_sales
SELECT date_trunc('month', day)::DATE AS order_month,
    count(*) FILTER (layer = 1) AS bronze_rows, count(*) FILTER (layer = 2) AS silver_rows,
    count(*) FILTER (layer = 3) AS gold_rows,
    ifnull(sum(amount) FILTER (layer = 1), 0)::BIGINT AS bronze_amount,
    ifnull(sum(amount) FILTER (layer = 2), 0)::BIGINT AS silver_amount,
    ifnull(sum(amount) FILTER (layer = 3), 0)::BIGINT AS gold_amount,
    silver_amount - bronze_amount AS repair_effect, gold_amount - silver_amount AS fanout_effect
FROM (
    SELECT 1 AS layer, sls_order_dt AS day, raw.sls_sales AS amount FROM sales_records WHERE extract_dt IS NULL
    UNION ALL SELECT 2, sls_order_dt, sls_sales FROM sales_records WHERE extract_dt IS NULL
    UNION ALL SELECT 3, order_date, sales FROM gold_fact_sales
)
GROUP BY order_month
