-- The sales fact.
-- uses: fact_records
SELECT * EXCLUDE (extract_dt, sls_cust_id) FROM fact_records WHERE extract_dt IS NULL
