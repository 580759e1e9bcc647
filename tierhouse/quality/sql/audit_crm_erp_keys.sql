-- Customer numbers that one of the three lists lacks.
-- uses: silver_customers, silver_erp_customers, silver_erp_locations
SELECT customer_number, count(*) FILTER (list = 1) AS crm_rows, count(*) FILTER (list = 2) AS erp_customer_rows,
    count(*) FILTER (list = 3) AS erp_location_rows
FROM (
    SELECT cst_key AS customer_number, 1 AS list FROM silver_customers
    UNION ALL SELECT cid, 2 FROM silver_erp_customers
    UNION ALL SELECT cid, 3 FROM silver_erp_locations
)
WHERE customer_number IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT list) < 3
