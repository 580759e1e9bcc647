-- Implausible birth dates.
-- uses: silver_erp_customers
SELECT bdate, count(*) AS row_count
FROM silver_erp_customers
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2026-01-01'
GROUP BY ALL
