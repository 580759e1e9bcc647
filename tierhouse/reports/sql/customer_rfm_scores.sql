-- Each buyer's measures and grades.
-- uses: silver_sales
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT sls_cust_id AS customer_id, (DATE '2026-01-01' - max(sls_order_dt))::INT AS recency_days,
        count(DISTINCT sls_ord_num) AS order_count, ifnull(sum(sls_sales), 0)::BIGINT AS total_sales
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt < DATE '2026-01-01'
    GROUP BY ALL
)
