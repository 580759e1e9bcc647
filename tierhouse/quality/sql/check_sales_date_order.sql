-- Lines ordered after they were shipped or due.
-- uses: silver_sales
FROM silver_sales WHERE least(sls_ship_dt, sls_due_dt) < sls_order_dt
