-- The buyers of the last 30 and 365 days on each day, and those gained, won back and lapsed.
-- uses: silver_sales
WITH days AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS snapshot_date
), visits AS (
    SELECT DISTINCT sls_cust_id AS buyer, sls_order_dt AS day FROM silver_sales WHERE sls_cust_id IS NOT NULL
), idle AS (
    SELECT snapshot_date, buyer, min(snapshot_date - day) AS days_idle,
        min(snapshot_date - day) FILTER (day < snapshot_date) AS days_before
    FROM days LEFT JOIN visits ON day <= snapshot_date GROUP BY ALL
)
SELECT snapshot_date, count(*) FILTER (days_idle < 30) AS active_30d, count(*) FILTER (days_idle < 365) AS active_365d,
    count(*) FILTER (days_idle = 0 AND days_before IS NULL) AS new_buyers,
    count(*) FILTER (days_idle = 0 AND days_before > 365) AS returned_buyers,
    count(*) FILTER (days_idle = 365) AS lapsed_buyers
FROM idle GROUP BY ALL
