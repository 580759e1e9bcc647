-- The lines that are open on each day.
-- uses: silver_sales
SELECT snapshot_date, count(sls_order_dt) AS open_lines, ifnull(sum(sls_sales), 0)::BIGINT AS open_sales,
    count(*) FILTER (sls_due_dt < snapshot_date) AS past_due_lines
FROM (SELECT day::DATE AS snapshot_date FROM generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY) d(day))
LEFT JOIN silver_sales ON sls_order_dt <= snapshot_date AND snapshot_date < sls_ship_dt
GROUP BY ALL
