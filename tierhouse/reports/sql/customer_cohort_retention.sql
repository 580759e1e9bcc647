-- Activity of each month's first-time buyers.
-- uses: silver_sales
WITH lines AS (
    SELECT *, date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INT AS month_offset,
    count(DISTINCT sls_cust_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    ifnull(sum(sls_sales), 0)::BIGINT AS total_sales
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
