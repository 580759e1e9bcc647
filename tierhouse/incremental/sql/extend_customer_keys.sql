-- The dimension's keys, followed by those of new customers.
-- uses: gold_dim_customers
SELECT customer_key, customer_id, NULL::DATE AS added_dt FROM gold_dim_customers
UNION ALL
SELECT (SELECT count(*) FROM gold_dim_customers) + row_number() OVER (ORDER BY min(extract_dt), cst_id), cst_id,
    min(extract_dt)
FROM crm_cust_updates ANTI JOIN gold_dim_customers ON customer_id = cst_id
WHERE cst_id IS NOT NULL
GROUP BY cst_id
